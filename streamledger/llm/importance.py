"""A quality classifier by importance resampling.

Two generative models, one of the texts labelled good and one of all texts, give the
probability of each hashed word or word pair. A text's importance is the ratio of its
probabilities under both. Adding Gumbel noise to the logarithm and keeping the top k draws k
texts without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.tables import packed, unpacked, written
from streamledger.llm.words import Texts, grams, inside, slices

BUCKETS = 10_000
MAX_TARGET_TEXTS = 20_000


def _buckets(part: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of every word and word pair."""
    rows, h = part.row_of_word(), part.hashes()
    pairs = inside(rows, 2)
    features = np.concatenate([h, grams(h, 2)[pairs]]) % np.uint64(buckets)
    return np.concatenate([rows, rows[: len(pairs)][pairs]]), features.astype(np.int64)


def _count(target_ids: frozenset, buckets: int):
    """Counts of each bucket over all texts and over the target's, summed for each task."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            good = np.array([i in target_ids for i in batch.column("_id").to_pylist()], bool)
            for part in slices(batch.column("_text")):
                rows, found = _buckets(part, buckets)
                total += np.bincount(found, minlength=buckets)
                target += np.bincount(found[good[rows + part.first_row]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([np.arange(buckets), total, target], ["bucket", "total", "target"])

    return emit


def _weigh(ratios: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for part in slices(batch.column("_text")):
                rows, found = _buckets(part, len(ratios))
                sums.append(np.bincount(rows, ratios[found], minlength=part.rows))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("_others", "_row_id", "_row_text")), pa.array(np.concatenate(sums))], ["_others", "_row_id", "_row_text", "log_weight"])

    return emit


def kth_largest(df: DataFrame, column: str, k: int, steps: int = 1000) -> float:
    """The k-th largest value, by histograms that close in on it.

    Each pass counts the values in `steps` equal parts of the range that holds it, so the
    driver sees `steps` numbers, and nothing is sorted."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / steps
        if low + width == low:
            break
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(steps - 1)).alias("part")
        counts = df.where(F.col(column).between(low, high)).groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r.part):
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = BUCKETS,
    max_target_texts: int = MAX_TARGET_TEXTS,
    seed: int = 11,
) -> DataFrame:
    """Draw a `share` of `docs` that resembles the texts whose ids `target_ids` lists.

    Returns the drawn rows without their text, with `log_weight` (the log of the ratio) and
    `score` (with noise). The noise depends on the row and `seed`, so a repeated run draws
    the same. The target model is fitted on at most about `max_target_texts` of the target
    texts, chosen by a hash of the id; the model of all texts counts every text.

    A NULL or empty text weighs 0, as any text does if there are no target ids. NULL ids
    belong to no target. Equal rows have equal scores, and rows that tie with the last one
    drawn are all kept. An empty table gives an empty result.
    """
    new = ["log_weight", "score"]
    ids = target_ids.select(F.col(target_ids.columns[0]).alias("id")).dropna()
    n = ids.count()
    chosen = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, max_target_texts / max(n, 1)) * (1 << 30))
    target = frozenset(r.id for r in ids.where(chosen).collect())  # bounded by max_target_texts

    rows = packed(docs, id_col, text_col)
    counted = rows.select(F.col(f"_others.`{id_col}`").alias("_id"), "_text").mapInArrow(_count(target, buckets), "bucket long, total long, target long")
    counts = np.zeros((2, buckets))
    for row in counted.groupBy("bucket").agg(F.sum("total"), F.sum("target")).collect():  # one row for each bucket
        counts[:, row[0]] = row[1:]
    total, good = counts + 1
    ratios = np.log(good / good.sum()) - np.log(total / total.sum()) if counts[1].any() else np.zeros(buckets)

    fields = StructType([rows.schema["_others"], *StructType.fromDDL("_row_id long, _row_text long, log_weight double").fields])
    uniform = (F.pmod(F.xxhash64("_row_id", "_row_text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = written(rows.mapInArrow(_weigh(ratios), fields).withColumn("score", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    k = round(share * scored.count())
    drawn = scored.where(F.col("score") >= kth_largest(scored, "score", k)) if k else scored.limit(0)
    return unpacked(drawn, docs.drop(text_col), "", new)
