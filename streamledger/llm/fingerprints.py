"""Threshold-scaled fingerprints: every shingle hash below a fixed fraction of all hashes.

The fraction is the same for all texts, so a fingerprint grows with its text, fingerprints
of parts merge by union, and the share of one text inside a much longer one can be
estimated: both keep the same shingles of what they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.words import as_bytes, grams, slices

SHINGLE_WORDS = 5
SCALE = 4


def sketches(texts: pa.Array, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> list[tuple[int, np.ndarray]]:
    """For each text, the scale and its sorted shingle hashes below 2**64 / scale.

    If none lies below, the least hash stands for the text, so that only a text without words
    has an empty sketch. A text shorter than a shingle is one shingle."""
    out, most = [], np.uint64((2**64 - 1) // scale)
    for part in slices(texts):
        words = part.hashes()
        h = grams(words, shingle_words)
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True):
            own = h[a : b - shingle_words + 1] if b - a >= shingle_words else grams(words[a:b], b - a) if b > a else h[:0]
            low = np.unique(own[own <= most])
            out.append((scale, low if len(low) or not len(own) else own.min(keepdims=True)))
    return out


def likeness(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> float:
    """Estimated share of the smaller text's shingles that the other has too, 0 to 1. The finer
    sketch is cut to the coarser scale first. Two texts without shingles are alike."""
    scale = max(a[0], b[0])
    most = np.uint64((2**64 - 1) // scale)
    x, y = (h if own == scale else h[: np.searchsorted(h, most, "right")] for own, h in (a, b))
    if not len(x) or not len(y):
        return float(len(a[1]) == len(b[1]) == 0)
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def as_text(sketch: tuple[int, np.ndarray]) -> str:
    """The scale, a colon and the hashes as 16 hexadecimal digits each."""
    return f"{sketch[0]}:{sketch[1].astype('>u8').tobytes().hex()}"


def _fingerprint(shingle_words: int, scale: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketches(batch.column(batch.num_columns - 1), shingle_words, scale)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(as_text, found), pa.string())], [*batch.schema.names, "fingerprint"])

    return emit


def fingerprint_documents(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> DataFrame:
    """Add `fingerprint` to each row, in place of a column of that name. A NULL or empty text
    has no hashes. Rows are independent, so ids may be NULL or repeat; empty stays empty."""
    own = docs.drop("fingerprint")
    rows = own.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = rows.mapInArrow(_fingerprint(shingle_words, scale), StructType([rows.schema["row"], *StructType.fromDDL("text string, fingerprint string").fields]))
    return found.select("row.*", "fingerprint")


def _range_of(bounds: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(bounds, batch.column("id").to_numpy(zero_copy_only=False), "right")
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), batch.column("id")], ["part", "id"])

    return emit


def _deal(firsts: np.ndarray):
    """Send each document to the range of ids it lies in, and the first of a range also to
    the end of the range before it, as the successor of that range's last document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(firsts)
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            own = np.maximum(np.searchsorted(firsts, ids, "right") - 1, 0)
            opens = np.flatnonzero(firsts[own] == ids)
            for rows, part, after in ((np.arange(len(ids)), own, False), (opens, (own[opens] - 1) % n, True)):
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array([after] * len(rows), pa.bool_()), *taken.columns], ["part", "after", *taken.schema.names]
                )

    return emit


def _compare(shingle_words: int, scale: int):
    """Fingerprint each document, an edited copy of it, and its successor."""

    def block(rows: list[tuple[int, int, str]], successor: tuple[int, int, str]) -> pa.RecordBatch:
        texts = [r[2] for r in rows] + [successor[2]]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:], strict=False)]
        own, new = (sketches(pa.array(x, pa.string()), shingle_words, scale) for x in (texts, edited))
        return pa.RecordBatch.from_pydict({
            "id": pa.array([r[1] for r in rows], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [as_text(s) for s in own[:-1]],
            "edited_fingerprint": [as_text(s) for s in new],
            "near_edited": [likeness(a, b) for a, b in zip(own, new, strict=False)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:], strict=False)],
        })

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, str]] = []
        size, closed = 0, None
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for part, after, i, text in zip(batch.column("part").to_pylist(), batch.column("after").to_pylist(), batch.column("id").to_pylist(), texts, strict=True):
                if part == closed:
                    continue  # an equal id after the successor
                row = (part, i, text.as_py().decode())
                if waiting and (after or size > 4_000_000):
                    yield block(waiting, row)
                    waiting, size = [], 0
                if after:
                    closed = part
                else:
                    waiting.append(row)
                    size += len(row[2])

    return emit


def edit_sensitivity(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, scale: int = SCALE, ranges: int | None = None
) -> DataFrame:
    """Measure how fingerprints react to edits, over a whole corpus.

    The edited copy of a text has its last half (rounded down, in code points) replaced by as
    many first code points of the next document's text, or all of them. Next is by ascending
    id; the last document is followed by the first. Returns the id as a long, `n_chars`,
    `edited_sha256`, `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next` (the
    likeness to the edited copy and to the next document).

    A NULL text is empty. Rows with a NULL id come first, and rows with equal ids follow one
    another by text. An empty table gives an empty result. Other columns are not read.

    Documents are dealt to `ranges` ranges of ids, by default two for each shuffle partition,
    so each text is shuffled once.
    """
    spark = docs.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(2**63)
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(lowest)).alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    steps = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    found = rows.agg(F.percentile_approx("id", steps, F.lit(max(10_000, 10 * ranges))).alias("at")).first().at
    # quantiles are rounded; the least id from each on exists and opens a range
    opening = rows.select("id").mapInArrow(_range_of(np.unique(np.array(found or [], np.int64))), "part int, id long")
    at = np.sort(np.array([r.id for r in opening.groupBy("part").agg(F.min("id").alias("id")).collect()], np.int64))
    dealt = rows.mapInArrow(_deal(at), "part int, after boolean, id long, text string")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "after", "id", "text")
    measured = ordered.mapInArrow(
        _compare(shingle_words, scale),
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return measured.withColumn("id", F.nullif("id", F.lit(lowest))).withColumnRenamed("id", id_col)
