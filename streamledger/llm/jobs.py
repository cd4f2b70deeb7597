"""Jobs over the corpus tables `documents`, `labels` and `pages` of one folder.

Each runs an operator of this package over a whole table with its standard settings.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm import bpe, exact_dedup, fingerprints, importance, ngram_join, packing, personal_data, quality_rules, secret_scan, substring_dedup, url_filter
from streamledger.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digests(found: DataFrame, column: str, known: list[str]) -> DataFrame:
    """Numbers of each known kind, a digest of the known spans, and all spans as text."""
    of = lambda kind: F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of, known), F.sha2(_listed(F.filter(column, lambda s: s["kind"].isin(known))), 256).alias("base_sha256"), _listed(F.col(column)).alias("spans")
    )


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words or more that repeat in the
    corpus, and a digest of the words that are left, joined by one space."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary and decode it again."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    rated = quality_rules.rate_quality(read_table(spark, tables, "documents").select("doc_id", "text", "lang"))
    return rated.drop("lang")


def importance_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good. As many are drawn as the
    share of good ones among the labels calls for."""
    labels = read_table(spark, tables, "labels")
    good = F.col("quality") == 1
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    target = labels.where(good & (F.col("toxic") == 0)).select("doc_id")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return importance.resample(docs, target, share).withColumn("kept", F.lit(True))


def fingerprint_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of a half-replaced copy, with their likeness."""
    return fingerprints.edit_sensitivity(read_table(spark, tables, "documents"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    return _span_digests(found, "secrets", ["assign", "access", "hex"])


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of each document and its number of near duplicates."""
    return ngram_join.near_duplicate_classes(read_table(spark, tables, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    return _span_digests(found, "personal_data", ["email", "ip", "card", "phone"])


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block the URL of each page."""
    return url_filter.judge_urls(read_table(spark, tables, "pages").select("page_id", "url")).drop("url")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have the same text, and the one of each group that stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    marked = exact_dedup.mark_copies(read_table(spark, tables, "documents").select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
