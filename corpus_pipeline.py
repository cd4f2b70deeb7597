"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; all but the last keep
the columns of `docs`. `run` writes each result to the shared folder and reads it back, so a
stage starts from files and a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm import ngram_join, packing, personal_data, quality_rules, substring_dedup
from streamledger.llm.jobs import vocabulary
from streamledger.llm.tables import written
from streamledger.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that repeat across or within documents."""
    return _recounted(substring_dedup.remove_repeated_passages(docs).select(docs.columns))


def private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by their kind."""
    return _recounted(personal_data.remove_personal_data(docs))


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack their ids into sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", private_data),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
