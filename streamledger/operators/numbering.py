"""Consecutive row numbers without moving rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_consecutive_ids(df: DataFrame, start: int | Column, out: str) -> DataFrame:
    """Number rows start, start+1, ... in partition order.

    Each partition's row count is aggregated (one row per partition), prefix-summed, and
    joined back, so rows stay where they are. Ids are stable when the input is: persist or
    write non-deterministic inputs first.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    d = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = d.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_before"))
    # the row's position inside its partition is the low 33 bits of the monotonic id
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    j = d.join(offsets, "_pid")
    return j.withColumn(out, (start_col + F.col("_before") + position).cast("long")).drop("_pid", "_mono", "_before")
