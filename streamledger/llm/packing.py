"""Packing tokenized documents into fixed windows with minimum bin slack.

A document longer than a window is cut into full windows and a rest. Only the number of
rests of each length goes to the driver: at most one number for each length, however large
the corpus. There, the longest rest left over opens a window, and a subset-sum table of the
remaining lengths, one bit for each sum, picks those that fill it closest to capacity. The
same choice is repeated for as many windows as its lengths last. The resulting plan is as
small as the table of lengths, and each piece finds its place by its number among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.tables import written
from streamledger.llm.tokens import PATTERN, PieceEncoder, read_ranks

WINDOW = 2048
END_ID = 1


class Fill(NamedTuple):
    """So many windows that each hold, for every length, the same number of pieces."""

    windows: int
    pieces: dict[int, int]


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Pieces, by length, whose sum comes closest to `room`; long pieces are tried first."""
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        most = min(counts[length], room // length)
        if not most:
            continue
        steps.append((length, sums))
        copies = 1
        while most:
            copies = min(copies, most)
            sums |= sums << copies * length
            most -= copies
            copies *= 2
        sums &= (2 << room) - 1
        if sums >> room:
            break
    target = sums.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, before in reversed(steps):
        while not before >> target & 1:
            target -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def fill_windows(counts: dict[int, int], capacity: int = WINDOW) -> list[Fill]:
    """Fill windows with all pieces, given how many there are of each length."""
    left = {length: n for length, n in counts.items() if n}
    fills = []
    while left:
        longest = max(left)
        left[longest] -= 1
        pieces = _fullest(left, capacity - longest)
        left[longest] += 1
        pieces[longest] = pieces.get(longest, 0) + 1
        windows = min(left[length] // n for length, n in pieces.items())
        fills.append(Fill(windows, pieces))
        for length, n in pieces.items():
            left[length] -= windows * n
            if not left[length]:
                del left[length]
    return fills


_encoders: dict[str, PieceEncoder] = {}


def _encoder(file: str) -> PieceEncoder:
    if file not in _encoders:
        import tiktoken

        with open(SparkFiles.get(file), "rb") as f:
            library = tiktoken.Encoding("pack", pat_str=PATTERN, mergeable_ranks=read_ranks(f.read()), special_tokens={})

        def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids = [library.encode_ordinary(p.decode()) for p in pieces]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

        _encoders[file] = PieceEncoder(encode)
    return _encoders[file]


def _pieces(file: str, window: int, end_id: int, with_ids: bool):
    """Tokenize and cut; number the pieces of each length within the task."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(file), TaskContext.get().partitionId()
        met = [0] * (window + 1)
        for batch in batches:
            row = 0
            for part in encoder.texts(batch.column("text")):
                out: dict[str, list] = {k: [] for k in ("row", "start", "length", "ids_crc32", "doc_tokens", "number", "ids")}
                for i in range(len(part.bounds) - 1):
                    ids = np.append(part.ids[part.bounds[i] : part.bounds[i + 1]], np.uint32(end_id)).astype("<u4", copy=False)
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        for k, v in zip(out, (row + i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), met[len(piece)], piece), strict=True):
                            out[k].append(v)
                        met[len(piece)] += 1
                row += len(part.bounds) - 1
                columns = {"id": batch.column("id").take(pa.array(out.pop("row"), pa.int64()))}
                ids = out.pop("ids")
                columns |= {k: pa.array(v, pa.int64()) for k, v in out.items()}
                columns["task"] = pa.array([task] * len(ids), pa.int32())
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()

    return emit


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack their ids, each followed by `end_id`, into windows.

    Returns one row for each piece of a document: the id column, `start` (ids of the document
    before it), `length`, `ids_crc32` (of little-endian unsigned 32-bit ids), `doc_tokens`,
    `sequence_id` (numbered from 0), `offset` in that sequence and, if `with_ids`, `ids`.
    Pieces lie in a sequence without gaps; what is left behind them is padding.

    `ranks_file` is a .tiktoken file; special tokens are ordinary text. A NULL or empty text
    consists of `end_id` alone. Each row is a document, also with a NULL or repeated id. An
    empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_file)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    fields = "start long, length long, ids_crc32 long, doc_tokens long, number long, task int" + ", ids array<int>" * with_ids
    pieces = written(
        rows.mapInArrow(_pieces(ranks_file.rsplit("/", 1)[-1], window, end_id, with_ids), StructType([rows.schema["id"], *StructType.fromDDL(fields).fields])),
        "pieces",
    )
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # `window` rows at most

    places, sequence, first = [], 0, dict.fromkeys(lengths, 0)
    for fill in fill_windows(lengths, window):
        offset = 0
        for length, n in sorted(fill.pieces.items(), reverse=True):
            places.append((length, first[length], first[length] + n * fill.windows, n, sequence, offset))
            first[length] += n * fill.windows
            offset += n * length
        sequence += fill.windows
    plan = spark.createDataFrame(places, "length long, first long, end long, each long, sequence long, at long")

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("number"))
    # the plan's size depends on the window alone, so it is safe to broadcast
    placed = numbered.join(F.broadcast(plan), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    nth = F.col("rank") - F.col("first")
    return placed.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )
