"""Connected components of a graph that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node: its least node, for all but that node itself.

    `edges` has two columns of one type; a row joins two nodes. Returns `node` and `root`.
    Each round links the neighbours of a node to the least of them, first those above the
    node and then those below, until every component is a star. That takes few rounds, about
    the logarithm of the number of nodes, and moves each edge a fixed number of times in one.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = written(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "edges")
    digest = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
    before = digest(now)
    while before[0]:
        both = now.select(F.col("node").alias("at"), F.col("root").alias("other")).union(now.select("root", "node"))
        least = both.groupBy("at").agg(F.min("other").alias("low")).select("at", F.least("at", "low").alias("low"))
        above = both.where("other > at").join(least, "at").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        lowest = above.groupBy("node").agg(F.min("root").alias("low"))
        linked = above.join(lowest, "node")
        below = linked.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        now = written(below.union(lowest.select("node", "low")).distinct(), "edges")
        after = digest(now)
        if after == before:
            break
        before = after
    return now
