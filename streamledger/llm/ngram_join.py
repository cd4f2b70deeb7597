"""Similarity join of texts by the Jaccard index of their word n-grams.

MinHash signatures are cut into bands. Texts that agree in a whole band become candidates;
the numbers of bands and rows are chosen for the wanted recall at the threshold. Candidates
are then verified on their full n-gram sets:

1. Texts with equal n-gram sets form one node, however many they are.
2. Shuffled by band hash, each node is tied to the least node of its bucket: one row for each
   member, never all pairs. The connected components of these ties, the families, hold every
   candidate pair.
3. Each family is verified in blocks of `BLOCK` nodes, every block against every other. A
   task holds two blocks, so a family may be of any size, and none of its links is lost. Only
   counts of links and a spanning forest leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.components import connected_components
from streamledger.llm.tables import ROW_KEYS, packed, unpacked, written
from streamledger.llm.words import grams, mix, new_groups, slices, whole_groups

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 100
BLOCK = 512


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with the wanted probability.

    Texts with similarity s agree in a band of r rows with probability s**r. More rows let
    fewer dissimilar pairs through; the most that `max_hashes` allow are taken."""
    best = None
    for rows in range(1, max_hashes + 1):
        agree = threshold**rows
        bands = np.ceil(np.log(1 - recall) / np.log1p(-agree)) if 1e-9 < agree < 1 else 1 if agree == 1 else np.inf
        if bands * rows <= max_hashes:
            best = int(bands), rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall} at {threshold}")
    return best


def gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text; fewer words than n are one n-gram."""
    for part in slices(column):
        words = part.hashes()
        h = grams(words, n)
        for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True):
            yield np.unique(h[a : b - n + 1]) if b - a >= n else grams(words[a:b], b - a) if b > a else h[:0]


def _signatures(n: int, bands: int, rows: int):
    random = np.random.default_rng(9)
    flips = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
    factors = random.integers(0, 2**31, (bands * rows, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    weights = random.integers(0, 2**63, (1, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    own = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def bucket(grams_of_text: np.ndarray) -> np.ndarray:
        short = (grams_of_text >> np.uint64(32)).astype(np.uint32)
        least = np.full(bands * rows, 2**32 - 1, np.uint32)
        for i in range(0, len(short), 2048):
            np.minimum(least, ((short[i : i + 2048] ^ flips) * factors).min(axis=1), out=least)
        return mix((least.reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64) ^ own).view(np.int64)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, buckets = [], []
            for found in gram_sets(batch.column("_text"), n):
                sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                buckets.append(bucket(found) if len(found) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("_others", *ROW_KEYS)), pa.array(sets, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["_others", *ROW_KEYS, "node", "buckets"],
            )

    return emit


def _sets(n: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in enumerate(gram_sets(batch.column("_text"), n)):
                row = batch.slice(i, 1)
                sets = pa.array([found.view(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(row.column(k) for k in MEMBER), sets], [*MEMBER, "grams"])

    return emit


MEMBER = ["node", "family", "block", "blocks", "copies"]
GROUP = ["family", "low", "high"]


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share, by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner = owner[shared]
    _, column = np.unique(column[shared], return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def _verify(threshold: float):
    """Links and a spanning forest within two blocks of a family."""

    def links(group: pa.Table) -> tuple[list[bytes], np.ndarray, list[bytes]] | None:
        nodes = group["node"].to_pylist()
        order = sorted({node: i for i, node in enumerate(nodes)}.values(), key=nodes.__getitem__)
        nodes = [nodes[i] for i in order]
        grams_of = group["grams"].combine_chunks()
        sets = [grams_of[i].values.to_numpy() for i in order]
        block, copies = (group[k].to_numpy()[order] for k in ("block", "copies"))
        size = np.array([len(s) for s in sets], np.float32)
        common = common_grams(sets)
        near = common >= threshold * (size[:, None] + size - common) - 1e-4
        np.fill_diagonal(near, False)
        if group["low"][0] != group["high"][0]:
            near &= block[:, None] != block  # pairs within a block have their own task
        linked = np.flatnonzero(near.any(axis=1))
        if not len(linked):
            return None
        root = np.arange(len(nodes))
        while True:
            least = np.minimum(root, np.where(near, root, len(nodes)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return [nodes[i] for i in linked], (near @ copies)[linked], [nodes[i] for i in root[linked]]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP, rows=1000):
            bounds = new_groups(table, GROUP)
            found = [x for a, b in zip(bounds, bounds[1:], strict=False) if b - a > 1 and (x := links(table.slice(a, b - a)))]
            if found:
                nodes, counts, roots = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x for y in nodes for x in y], pa.binary()), pa.array(np.concatenate(counts), pa.int64()), pa.array([x for y in roots for x in y], pa.binary())],
                    ["node", "links", "root"],
                )

    return emit


def _classes(rows: DataFrame, ngram: int, threshold: float, recall: float, block: int) -> DataFrame:
    """`_others`, ROW_KEYS, `component` and `n_links` of each row."""
    bands, band_rows = choose_bands(threshold, recall)
    fields = StructType.fromDDL(f"{ROW_KEYS[0]} long, {ROW_KEYS[1]} long, node binary, buckets array<long>")
    signed = written(rows.mapInArrow(_signatures(ngram, bands, band_rows), StructType([rows.schema["_others"], *fields.fields])), "signatures")

    nodes = signed.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ROW_KEYS)).alias("row"), F.first("buckets").alias("buckets"))
    in_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    least = in_buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("bucket", "least")
    families = connected_components(in_buckets.join(least, "bucket").select("node", "least"))

    members = families.select("node", F.col("root").alias("family")).union(families.select("root", "root").distinct())
    sizes = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = members.join(sizes, "family").join(nodes.select("node", "copies", "row.*"), "node")
    members = written(members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "families")
    sets = rows.select("_text", *ROW_KEYS).join(members, ROW_KEYS).mapInArrow(_sets(ngram), "node binary, family binary, block int, blocks int, copies long, grams array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = sets.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    links = paired.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(_verify(threshold), "node binary, links long, root binary")
    links = written(links, "links")

    components = connected_components(links.select("node", "root"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = signed.drop("buckets").join(nodes.select("node", "copies"), "node").join(counted, "node", "left").join(components, "node", "left")
    return found.select(
        "_others", *ROW_KEYS, F.coalesce("root", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM, threshold: float = THRESHOLD, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """Join texts whose sets of `ngram`-word sequences have a Jaccard index of `threshold`
    or more.

    Returns the columns of `docs` but the text, with `class_id`, the least id among the texts
    that links join directly or through others, and `n_links`, the number of other rows that
    are this similar. A pair at the threshold is found with probability `recall` or more, and
    a more similar one is surer; no pair below the threshold is linked.

    A text of fewer words than `ngram` is one n-gram. Texts without words, also NULL, equal
    one another. Each row is a text, also with a NULL or repeated id; a class in which all ids
    are NULL has a NULL `class_id`. An empty table gives an empty result.
    """
    found = written(_classes(packed(docs, id_col, text_col), ngram, threshold, recall, block), "classes")
    ids = found.groupBy("component").agg(F.min(F.col(f"_others.`{id_col}`")).alias("class_id"))
    return unpacked(found.join(ids, "component"), docs.drop(text_col), "", ["class_id", "n_links"])


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM, threshold: float = THRESHOLD, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """Keep one row of each class of `near_duplicate_classes`: the one with the least id."""
    rows = packed(docs, id_col, text_col)
    found = written(_classes(rows, ngram, threshold, recall, block), "classes")
    first = found.groupBy("component").agg(F.min(F.struct(F.col(f"_others.`{id_col}`").alias("id"), *ROW_KEYS)).alias("row")).select("row.*").drop("id")
    kept = rows.join(first, ROW_KEYS)
    if not found.groupBy(*ROW_KEYS).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(ROW_KEYS)  # rows equal in id and text
    return unpacked(kept, docs, text_col)
