"""Jobs over the raw topic records: duplicates, offsets, ordering, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.functions.times import seconds_between
from streamledger.operators.ordered import max_before, previous_in_order
from streamledger.operators.quantiles import quantile_summary
from streamledger.sources.tables import read_table

# Offsets per range when ordering work is split inside one topic partition.
OFFSET_BUCKET = 1 << 20


def offset_bucket(width: int = OFFSET_BUCKET, col: str = "offset"):
    """Range of `width` consecutive offsets that a row falls in."""
    return F.floor(F.col(col) / F.lit(width))


def topic_duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records published more than once: same key and value bytes at different offsets."""
    m = read_table(spark, tables, "ticket_messages")
    m = m.where(F.col("value").isNotNull() & (F.length("value") > 0))
    agg = m.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        # a set of few partition numbers needs one shuffle of the payloads, a distinct count two
        F.size(F.collect_set("partition")).cast("long").alias("partitions"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return agg.where(F.col("copies") >= 2)


TOPIC_DUPLICATE_RECORDS_SQL = """
SELECT key, value, count(*) AS copies, min("timestamp") AS first_timestamp,
       count(DISTINCT "partition") AS partitions, min("offset") AS min_offset, max("offset") AS max_offset
FROM ticket_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY key, value HAVING count(*) >= 2
"""


def partition_offset_summary(spark: SparkSession, tables: str, offset_range: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time range, and records
    whose timestamp runs behind an earlier offset."""
    m = read_table(spark, tables, "ticket_messages").select("partition", "offset", "timestamp")
    base = m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    behind = max_before(m, ["partition"], ["offset"], "timestamp", offset_bucket(offset_range), "_prev_max")
    late = behind.groupBy("partition").agg(F.count_if(F.col("timestamp") < F.col("_prev_max")).alias("out_of_order"))
    j = base.join(late, "partition", "left")
    return j.select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "min_timestamp",
        "max_timestamp",
        F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order"),
    )


PARTITION_OFFSET_SUMMARY_SQL = """
WITH r AS (SELECT "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM ticket_messages)
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE "timestamp" < prev_max) AS out_of_order
FROM r GROUP BY "partition"
"""


def offset_gaps(spark: SparkSession, tables: str, offset_range: int = OFFSET_BUCKET) -> DataFrame:
    """Every maximal run of absent offsets between a partition's first and last record."""
    m = read_table(spark, tables, "ticket_messages").select("partition", "offset")
    prev = previous_in_order(m, ["partition"], ["offset"], "offset", offset_bucket(offset_range), "_prev")
    gaps = prev.where(F.col("offset") - F.col("_prev") > 1)
    return gaps.select(
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("gap_size"),
    )


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM ticket_messages),
l AS (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM l WHERE "offset" - prev > 1
"""

TOP_KEYS = 20


def hot_keys_topk(spark: SparkSession, tables: str, k: int = TOP_KEYS) -> DataFrame:
    """The k record keys with the most records, with their share of all records."""
    m = read_table(spark, tables, "ticket_messages").select("key")
    counts = m.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    top = counts.where(F.col("key").isNotNull()).orderBy(F.desc("records"), F.asc("key")).limit(k)
    # the window runs over the k rows that survive the limit
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("key")))
    return top.select(rank.cast("int").alias("rank"), "key", "records", (F.col("records") / total).alias("share"))


HOT_KEYS_TOPK_SQL = """
WITH c AS (SELECT key, count(*) AS records FROM ticket_messages WHERE key IS NOT NULL GROUP BY key),
t AS (SELECT count(*) AS n FROM ticket_messages)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank, key, records,
       CAST(records AS DOUBLE) / (SELECT n FROM t) AS share
FROM c ORDER BY records DESC, key ASC LIMIT 20
"""


def late_record_delays(spark: SparkSession, tables: str, offset_range: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: how far late records run behind, to size a stream's watermark.

    A record is late when its timestamp is earlier than the newest timestamp among earlier
    offsets of its partition; its delay is that difference in seconds. Exact counts and
    maximum, approximate quantiles. A partition without late records has 0 of them and no
    delays.
    """
    keys = ["topic", "partition"]
    m = read_table(spark, tables, "ticket_messages").select(*keys, "offset", "timestamp")
    behind = max_before(m, keys, ["offset"], "timestamp", offset_bucket(offset_range), "_prev_max")
    late = behind.where(F.col("timestamp") < F.col("_prev_max")).select(
        *keys, seconds_between("_prev_max", "timestamp").alias("delay")
    )
    summary = quantile_summary(late, keys, "delay", (0.5, 0.95, 0.99), ("p50_s", "p95_s", "p99_s"), "late_records", "max_s")
    return m.select(*keys).distinct().join(summary, keys, "left").fillna(0, ["late_records"])
