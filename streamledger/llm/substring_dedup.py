"""Removal of passages that occur more than once, over prefix-partitioned suffix trees.

A suffix starts at each word of each text. Two suffixes that share their first `min_words`
words meet at a deep internal node of the corpus's suffix tree, and the depth of that node is
the length of a repeat. The tree is never built whole:

1. Each suffix is filed under a prefix: the `prefix_words`-word sequence with the smallest
   hash among its first `min_words` words. Equal suffixes have the same prefix, and
   neighbouring ones mostly share one, so about one row for ten words is shuffled. A prefix
   that occurs once holds no repeat and is dropped here.
2. A prefix with at most `group_limit` occurrences makes one group that fits in memory. Its
   suffixes are sorted, which is the order of the leaves of its subtree, and the common
   prefix lengths of neighbours are the depths of the nodes between them. No node above
   `min_words` words is needed, so the first `min_words` words of a suffix are one symbol.
3. A prefix with more occurrences is lengthened to the first `min_words` words of each
   suffix. Such a prefix is a deep node by itself, of which only the size matters: it is
   counted with partial sums and never gathered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamledger.llm.tables import ROW_KEYS, packed, unpacked, written
from streamledger.llm.words import Texts, as_bytes, grams, inside, slices, whole_groups

MIN_WORDS = 35
PREFIX_WORDS = 8
GROUP_LIMIT = 50_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
NEW_FIELDS = "n_words long, n_removed long, removed_passages array<struct<start:int,end:int>>"
NEW_COLUMNS = ["n_words", "n_removed", "removed_passages"]


def _smallest_in_window(h: np.ndarray, width: int) -> np.ndarray:
    """For each position i, where the smallest of h[i:i+width] stands (the first of equals)."""
    at, least, span = np.arange(len(h)), h, 1
    while span < width:
        step = min(span, width - span)
        left, right = least[:-step], least[step:]
        at = np.where(left <= right, at[:-step], at[step:])
        least = np.minimum(left, right)
        span += step
    return at


def _runs(texts: Texts, words: np.ndarray, min_words: int, prefix_words: int):
    """Runs of consecutive suffixes filed under the same prefix occurrence: first and end
    suffix, the prefix's word position and hash, and the row."""
    rows = texts.row_of_word()
    empty = np.zeros(0, np.int64)
    if len(words) < min_words:
        return empty, empty, empty, words[:0], empty
    h = grams(words, prefix_words)
    at = _smallest_in_window(h, min_words - prefix_words + 1)
    valid = np.flatnonzero(inside(rows, min_words))
    at = at[valid]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else empty
    start = valid[first]
    end = start + np.diff(np.append(first, len(at)))
    return start, end, at[first], h[at[first]], rows[start]


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (n[0] numbers), then the same from start[1], and so on."""
    return np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)


def _prefixes(min_words: int, prefix_words: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in ROW_KEYS]
            for texts in slices(batch.column("_text")):
                _, _, at, h, rows = _runs(texts, texts.hashes(), min_words, prefix_words)
                place = (at - texts.bounds[rows]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [_signed(h), *(k[rows + texts.first_row] for k in keys), place], ["prefix", *ROW_KEYS, "place"]
                )

    return emit


def _suffixes(min_words: int, prefix_words: int):
    """For each listed prefix occurrence, the run of suffixes under it: one symbol for the
    first `min_words` words of each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in ROW_KEYS]
            listed = batch.column("_places")
            size = listed.value_lengths().to_numpy()
            listed_key = (np.repeat(np.arange(len(size)), size) << 32) + listed.flatten().to_numpy()
            for texts in slices(batch.column("_text")):
                words = texts.hashes()
                start, end, at, h, rows = _runs(texts, words, min_words, prefix_words)
                hit = np.isin((rows + texts.first_row << 32) + at - texts.bounds[rows], listed_key)
                start, h, rows, n = start[hit], h[hit], rows[hit], (end - start)[hit]
                symbols = _signed(grams(words, min_words))[_ranges(start, n)]
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(h), *(k[rows + texts.first_row] for k in keys),
                        (start - texts.bounds[rows]).astype(np.int32),
                        pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), symbols),
                    ],
                    ["prefix", *ROW_KEYS, "start", "symbols"],
                )

    return emit


def repeat_lengths(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each suffix, how many of its symbols some other suffix starts with too.

    `left` is the number of symbols from each position to the end of its sequence. The
    suffixes are sorted by doubling the compared length; the longest common prefix of a
    suffix is then the one with a neighbour."""
    rank = np.unique(symbols, return_inverse=True)[1] + 1
    compared, longest = 1, left.max(initial=0)
    while compared < longest:
        after = np.zeros(len(rank), np.int64)
        more = np.flatnonzero(left > compared)
        after[more] = rank[more + compared]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
        compared *= 2
    order = np.argsort(rank, kind="stable")
    a, b = order[:-1], order[1:]
    both = np.minimum(left[a], left[b])
    common = np.zeros(len(a), np.int64)
    equal, depth = np.arange(len(a)), 0
    while len(equal):
        equal = equal[both[equal] > depth]
        equal = equal[symbols[a[equal] + depth] == symbols[b[equal] + depth]]
        depth += 1
        common[equal] = depth
    lengths = np.zeros(len(symbols), np.int64)
    lengths[b] = common
    lengths[a] = np.maximum(lengths[a], common)
    return lengths


def _maximal_repeats(min_words: int):
    """The maximal repeats in the subtree of each prefix, as passages of their texts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["prefix"]):
            runs = table["symbols"].combine_chunks()
            n = runs.value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            within = _ranges(np.zeros(len(n), np.int64), n)
            lengths = repeat_lengths(runs.flatten().to_numpy(), n[row] - within)
            # a repeat that is one symbol shorter than the one before it is that one's tail
            tail = np.append(False, lengths[1:] < lengths[:-1]) & (within > 0)
            found = np.flatnonzero((lengths > 0) & ~tail)
            start = table["start"].to_numpy()[row[found]] + within[found]
            per_row = np.bincount(row[found], minlength=len(n))
            kept = np.flatnonzero(per_row)
            passages = pa.StructArray.from_arrays(
                [start.astype(np.int32), (start + lengths[found] - 1 + min_words).astype(np.int32)], ["start", "end"]
            )
            yield pa.RecordBatch.from_arrays(
                [*(table[k].to_numpy()[kept] for k in ROW_KEYS), pa.ListArray.from_arrays(np.append(0, np.cumsum(per_row[kept])).astype(np.int32), passages)],
                [*ROW_KEYS, "passages"],
            )

    return emit


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping repeats, cut them out of each text and list them."""
    for batch in batches:
        kept, n_words, n_removed, passages = [], [], [], []
        for text, repeats in zip(as_bytes(batch.column("_text")), batch.column("_repeats"), strict=True):
            text = text.as_py()
            words = [m.span() for m in WORD.finditer(text)] if repeats.is_valid else text.split()  # splits at the same six bytes
            spans: list[dict[str, int]] = []
            if repeats.is_valid:
                found = repeats.values.flatten()
                start, end = (found.field(i).to_numpy() for i in range(2))
                order = np.argsort(start)
                for s, e in zip(start[order].tolist(), end[order].tolist(), strict=True):
                    if spans and s <= spans[-1]["end"]:
                        spans[-1]["end"] = max(e, spans[-1]["end"])
                    else:
                        spans.append({"start": s, "end": e})
            left, at = [], 0
            for span in spans:
                left.append(text[at : words[span["start"]][0]])
                at = words[span["end"] - 1][1] + (words[span["start"]][0] == 0)  # no text starts with the gap behind a passage
            kept.append(b"".join([*left, text[at:]]))
            n_words.append(len(words))
            n_removed.append(sum(span["end"] - span["start"] for span in spans))
            passages.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("_others"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64()), pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["_others", "_text", *NEW_COLUMNS],
        )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    prefix_words: int = PREFIX_WORDS,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Remove every word inside a `min_words`-word sequence that also starts elsewhere.

    All copies go, the first one too, and repeats inside one text count. Returns `docs`
    with each passage cut out of its text, from its first word to its last, and with
    `n_words`, `n_removed` and `removed_passages` (maximal passages as word positions, end
    exclusive). Line breaks and spaces around a passage stay, but for the one behind a passage
    that opens its text; texts without a passage stay as they are. Columns of `docs` with the
    new names are replaced.

    A NULL text has no words and becomes empty. NULL and repeated ids are fine: each row
    counts as a text of its own, so equal rows are copies of one another. An empty table
    gives an empty result.
    """
    rows = packed(docs, id_col, text_col)
    keys = ", ".join(f"{k} long" for k in ROW_KEYS)
    found = rows.select("_text", *ROW_KEYS).mapInArrow(_prefixes(min_words, prefix_words), f"prefix long, {keys}, place int")
    # written first, so that the join reads two plain shuffles and a frequent prefix can be split
    often = written(found.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "prefix_counts")
    repeated = written(found.join(often, "prefix"), "repeated_prefixes")

    def suffixes(size: Column) -> DataFrame:
        places = repeated.where(size).groupBy(*ROW_KEYS).agg(F.collect_set("place").alias("_places"))
        # all columns pass through, so that the shuffle of the texts is the one used below
        return rows.join(places, ROW_KEYS).mapInArrow(_suffixes(min_words, prefix_words), f"prefix long, {keys}, start int, symbols array<long>")

    passages = (
        suffixes(F.col("n") <= group_limit).repartition("prefix").sortWithinPartitions("prefix")
        .mapInArrow(_maximal_repeats(min_words), f"{keys}, passages array<struct<start:int,end:int>>")
    )
    if not repeated.where(F.col("n") > group_limit).isEmpty():
        longer = suffixes(F.col("n") > group_limit).select("prefix", *ROW_KEYS, "start", F.posexplode("symbols").alias("i", "symbol"))
        nodes = longer.groupBy("prefix", "symbol").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        passage = F.expr(f"array(struct(start + i AS start, start + i + {min_words} AS end)) AS passages")
        passages = passages.unionByName(longer.join(nodes, ["prefix", "symbol"]).select(*ROW_KEYS, passage))
    passages = passages.groupBy(*ROW_KEYS).agg(F.collect_list("passages").alias("_repeats"))

    cut = rows.join(passages, ROW_KEYS, "left").mapInArrow(
        _cut, StructType([rows.schema["_others"], StructField("_text", StringType())] + StructType.fromDDL(NEW_FIELDS).fields)
    )
    return unpacked(cut, docs, text_col, NEW_COLUMNS)
