"""Batch ingestion of topic records into the lake, and payload checks around it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.tickets import KNOWN_TYPES, LAKE_COLUMNS, TICKET_FIELDS, TOPIC, is_known_type
from streamledger.functions.times import utc_day
from streamledger.functions.unicode_forms import canonical_variants
from streamledger.operators.enrich import all_null_ticket, null_field_count, routed_tickets, stamp, ticket_etl
from streamledger.sources import fs
from streamledger.sources.lake import append_lake, read_lake
from streamledger.sources.tables import read_table


def ingest_batch(messages: DataFrame, lake_path: str, topic: str = TOPIC, at: _dt.datetime | None = None) -> None:
    """Append one enriched lake row per topic record (one atomic Spark job, no shuffle)."""
    append_lake(ticket_etl(messages, topic, at), lake_path)


def ticket_batch_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every topic record into a new lake and return the lake as stored."""
    lake = fs.job_dir(spark, "ticket_batch_ingest") + "/lake"
    ingest_batch(read_table(spark, tables, "ticket_messages"), lake)
    return read_lake(spark, lake)[0]


def backfill_rows(messages: DataFrame, lake: DataFrame, topic: str = TOPIC, at: _dt.datetime | None = None) -> DataFrame:
    """Lake rows for tickets present in the topic but absent from the lake.

    One row per missing non-NULL ticket_id, from its record with the smallest
    (partition, offset). Stored tickets are dropped first, so only missing ones are sorted and
    aggregated, on the partitioning by ticket_id that the anti join leaves.
    """
    t = routed_tickets(messages, topic, keep=["partition", "offset"]).where(F.col("ticket_id").isNotNull())
    fields = [c for c in LAKE_COLUMNS[1:-1]]
    stored = lake.select("ticket_id").where(F.col("ticket_id").isNotNull()).distinct()
    missing = t.join(stored, "ticket_id", "left_anti")
    first = missing.groupBy("ticket_id").agg(F.min(F.struct("partition", "offset", *fields)).alias("_r"))
    rows = first.select("ticket_id", *[F.col(f"_r.{c}").alias(c) for c in fields])
    return stamp(rows, at=at).select(*LAKE_COLUMNS)


def backfill_lake(spark: SparkSession, messages: DataFrame, lake_path: str, topic: str = TOPIC) -> None:
    """Append the missing tickets to the lake; running it again appends nothing."""
    lake, _ = read_lake(spark, lake_path)
    rows = backfill_rows(messages, lake, topic)
    # materialise before appending: the rows depend on the lake they are appended to
    staged = fs.job_dir(spark, "lake_backfill_stage")
    rows.write.parquet(staged)
    append_lake(spark.read.parquet(staged), lake_path)


def lake_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that complete the lake from the topic, written as an appendable part."""
    out = fs.job_dir(spark, "lake_backfill") + "/rows"
    rows = backfill_rows(read_table(spark, tables, "ticket_messages"), read_table(spark, tables, "lake_tickets"))
    rows.write.parquet(out)
    return spark.read.parquet(out)


def quarantine_rows(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records that yield no ticket at all, with the reason."""
    t = routed_tickets(messages, topic, keep=["partition", "offset", "value"])
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.length("value") == 0, F.lit("empty"))
        .otherwise(F.lit("unparseable"))
    )
    return t.where(all_null_ticket()).select("partition", "offset", reason.alias("reason"), "value")


def payload_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quarantine table beside the lake and return it as written."""
    out = fs.job_dir(spark, "payload_quarantine") + "/quarantine"
    quarantine_rows(read_table(spark, tables, "ticket_messages")).write.parquet(out)
    return spark.read.parquet(out)


def payload_quality_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: records by how completely their payload parses."""
    t = routed_tickets(read_table(spark, tables, "ticket_messages"), TOPIC, keep=["partition", "value"])
    nulls = null_field_count()
    tomb = F.col("value").isNull() | (F.length("value") == 0)
    n_fields = len(TICKET_FIELDS)
    return t.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(tomb).alias("tombstones"),
        F.count_if(~tomb & (nulls == n_fields)).alias("unparseable"),
        F.count_if(~tomb & (nulls > 0) & (nulls < n_fields)).alias("partial"),
        F.count_if(~tomb & (nulls == 0)).alias("complete"),
    )


def known_type_spellings() -> list[str]:
    """Every spelling whose NFC form is one of the known type labels."""
    return sorted(set().union(*(canonical_variants(t) for t in KNOWN_TYPES)))


def unrouted_type_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Type labels outside the five known ones, with their record counts and whether they
    only differ from a known label by Unicode form.

    The Unicode test is a JVM-side `isin` against the known labels' spellings, computed
    once from the five labels themselves.
    """
    t = routed_tickets(read_table(spark, tables, "ticket_messages"), TOPIC)
    odd = t.where(~is_known_type("type")).groupBy("type").agg(F.count(F.lit(1)).alias("records"))
    nfc_known = F.coalesce(F.col("type").isin(*known_type_spellings()), F.lit(False))
    return odd.select("type", "records", nfc_known.alias("nfc_equal_known"))


def team_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Records per UTC day and support team, every record counted."""
    t = routed_tickets(read_table(spark, tables, "ticket_messages"), TOPIC, keep=["timestamp"])
    return t.groupBy(utc_day("timestamp").alias("day"), "support_team").agg(F.count(F.lit(1)).alias("records"))


def ingest_backlog_by_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: ticket records the lake does not hold yet, the oldest one's
    timestamp, and the partition's highest offset."""
    messages = read_table(spark, tables, "ticket_messages")
    records = routed_tickets(messages, TOPIC, keep=["partition", "timestamp"]).where(F.col("ticket_id").isNotNull())
    stored = read_table(spark, tables, "lake_tickets").select("ticket_id")
    waiting = (
        records.select("partition", "timestamp", "ticket_id")
        .join(stored, "ticket_id", "left_anti")
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("backlog"), F.min("timestamp").alias("oldest_timestamp"))
    )
    # the highest offset needs no payload: a separate scan of two narrow columns
    ends = messages.where(F.col("topic") == TOPIC).groupBy("partition").agg(F.max("offset").alias("max_offset"))
    return ends.join(waiting, "partition", "left").select(
        "partition", F.coalesce("backlog", F.lit(0)).alias("backlog"), "oldest_timestamp", "max_offset"
    )
