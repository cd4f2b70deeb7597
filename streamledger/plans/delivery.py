"""Jobs over the producers' delivery log: counters, audit documents, latency, outcomes.

Each job takes the folder holding the tables (`<name>.parquet`) and returns a DataFrame.
The `*_SQL` constants state the same results in plain SQL over the same tables; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.tickets import TOPIC
from streamledger.functions.times import (
    hour_bucket,
    iso_local_as_utc,
    millis_between,
    seconds_between,
    utc_iso,
    utc_iso_to_instant,
)
from streamledger.operators import counters as C
from streamledger.operators.audit import AUDIT_DOC_SCHEMA, audit_document, is_json_object
from streamledger.operators.enrich import routed_tickets
from streamledger.operators.membership import flag_membership
from streamledger.operators.ordered import latest_before
from streamledger.operators.quantiles import quantile_summary
from streamledger.sources import fs
from streamledger.sources.audit_files import read_audit_documents, write_audit_documents
from streamledger.sources.tables import read_table

RUN_SALTS = 64
COUNTER_COLUMNS = ("sent_attempts", "confirmed", "errors", "start_time", "last_update")


def delivery_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer run: attempts, confirmations, errors, attempts still without outcome,
    first send and last event. Replayed log rows count once."""
    log = read_table(spark, tables, "delivery_log")
    out = C.delivery_counters(log, ["producer_id", "run_id"])
    return out.select("producer_id", "run_id", "sent_attempts", "confirmed", "errors", "pending", "start_time", "last_update")


DELIVERY_COUNTERS_SQL = """
SELECT producer_id, run_id, count(*) AS sent_attempts,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       min(sent_at) AS start_time, max(greatest(sent_at, outcome_at)) AS last_update
FROM (SELECT DISTINCT attempt_id, producer_id, run_id, status, sent_at, outcome_at FROM delivery_log)
GROUP BY producer_id, run_id
"""


def delivery_counters_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Counters per ticket type over all producers."""
    log = read_table(spark, tables, "delivery_log")
    return C.delivery_counters(log, ["type"], with_pending=False).select("type", *COUNTER_COLUMNS)


DELIVERY_COUNTERS_BY_TYPE_SQL = """
SELECT type, count(*) AS sent_attempts,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'error') AS errors,
       min(sent_at) AS start_time, max(greatest(sent_at, outcome_at)) AS last_update
FROM (SELECT DISTINCT attempt_id, type, status, sent_at, outcome_at FROM delivery_log)
GROUP BY type
"""


def delivery_errors_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Failed sends per producer and error text, with first and last failure time."""
    log = read_table(spark, tables, "delivery_log")
    errs = C.attempts(log, ["producer_id", "error", "outcome_at"], status=C.ERROR)
    return errs.groupBy("producer_id", "error").agg(
        F.count(F.lit(1)).alias("errors"), F.min("outcome_at").alias("first_at"), F.max("outcome_at").alias("last_at")
    )


DELIVERY_ERRORS_BY_REASON_SQL = """
SELECT producer_id, error, count(*) AS errors, min(outcome_at) AS first_at, max(outcome_at) AS last_at
FROM (SELECT DISTINCT attempt_id, producer_id, error, outcome_at FROM delivery_log WHERE status = 'error')
GROUP BY producer_id, error
"""


def producer_totals(log: DataFrame) -> DataFrame:
    """Cumulative counters per producer over all its runs."""
    return C.delivery_counters(log, ["producer_id"], with_pending=False).select("producer_id", *COUNTER_COLUMNS)


def audit_documents(totals: DataFrame) -> DataFrame:
    """producer_id and the JSON audit document text (`value`) for each producer."""
    doc = audit_document(F.col("last_update"), F.col("sent_attempts"), F.col("confirmed"), F.col("errors"), F.col("start_time"))
    return totals.select("producer_id", doc.alias("value"))


def documents_as_totals(docs: DataFrame) -> DataFrame:
    """Read audit documents back into counter columns."""
    return docs.select(
        "producer_id",
        F.col("doc.metrics.sent_attempts").alias("sent_attempts"),
        F.col("doc.metrics.confirmed").alias("confirmed"),
        F.col("doc.metrics.errors").alias("errors"),
        utc_iso_to_instant(F.col("doc.metrics.start_time")).alias("start_time"),
        utc_iso_to_instant(F.col("doc.last_update")).alias("last_update"),
    )


def write_producer_audit(log: DataFrame, audit_root: str, version: int | None = None) -> str:
    """Write one audit document per producer from the delivery log, as a new complete version."""
    v = version if version is not None else time.time_ns() // 1000
    return write_audit_documents(audit_documents(producer_totals(log)), audit_root, v)


def producer_audit_write(spark: SparkSession, tables: str) -> DataFrame:
    """Build and save each producer's audit document; returns the saved documents read back."""
    log = read_table(spark, tables, "delivery_log")
    root = fs.job_dir(spark, "producer_audit_write")
    write_producer_audit(log, root, version=1)
    return documents_as_totals(read_audit_documents(spark, root))


PRODUCER_AUDIT_WRITE_SQL = """
SELECT producer_id, count(*) AS sent_attempts,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'error') AS errors,
       min(sent_at) AS start_time, max(greatest(sent_at, outcome_at)) AS last_update
FROM (SELECT DISTINCT attempt_id, producer_id, status, sent_at, outcome_at FROM delivery_log)
GROUP BY producer_id
"""


def counter_resume_frame(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Totals each producer run reports after restoring the audit file it found at start.

    The file a run finds is the latest write of its producer before the run's first send:
    an as-of join, done over hour buckets so one busy producer never lands in one task.
    """
    runs = C.delivery_counters(log, ["producer_id", "run_id"], with_pending=False)
    found = latest_before(
        runs,
        snapshots,
        by=["producer_id"],
        point_time="start_time",
        event_time="written_at",
        event_value=F.struct("written_at", "snapshot_id", "body"),
        bucket_of_time=hour_bucket,
        out="_base",
    )
    body = F.col("_base.body")
    restored = F.coalesce(is_json_object(body), F.lit(False))
    doc = F.from_json(body, AUDIT_DOC_SCHEMA)

    def base(field: str):
        return F.when(restored, F.coalesce(doc["metrics"][field], F.lit(0))).otherwise(F.lit(0)).cast("long")

    return found.select(
        "producer_id",
        "run_id",
        restored.alias("restored"),
        base("confirmed").alias("restored_confirmed"),
        (base("sent_attempts") + F.col("sent_attempts")).alias("sent_attempts"),
        (base("confirmed") + F.col("confirmed")).alias("confirmed"),
        (base("errors") + F.col("errors")).alias("errors"),
        F.when(restored, doc["metrics"]["start_time"]).otherwise(utc_iso(F.col("start_time"))).alias("start_time"),
    )


def counter_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer run: the totals it reports when resuming from its audit file."""
    return counter_resume_frame(read_table(spark, tables, "delivery_log"), read_table(spark, tables, "audit_snapshots"))


def ack_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer: send-to-acknowledgement latency quantiles in milliseconds."""
    log = read_table(spark, tables, "delivery_log")
    conf = C.attempts(log, ["producer_id", "sent_at", "outcome_at"], status=C.CONFIRMED)
    lat = conf.select("producer_id", millis_between("outcome_at", "sent_at").alias("latency"))
    return quantile_summary(
        lat, ["producer_id"], "latency", (0.5, 0.95, 0.99), ("p50_ms", "p95_ms", "p99_ms"), "attempts", "max_ms"
    )


def message_tickets(spark: SparkSession, tables: str, keep=("partition", "offset")) -> DataFrame:
    """Topic records parsed as the ingestion parses them, with envelope columns `keep`."""
    return routed_tickets(read_table(spark, tables, "ticket_messages"), TOPIC, keep=list(keep))


def ack_offset_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per confirmed attempt: is there a record at its (partition, offset), and does that
    record carry the same ticket?"""
    log = read_table(spark, tables, "delivery_log")
    conf = C.attempts(log, ["partition", "offset", "ticket_id"], status=C.CONFIRMED)
    recs = (
        message_tickets(spark, tables)
        .select("partition", "offset", F.col("ticket_id").alias("_rec_ticket"), F.lit(True).alias("_found"))
        .dropDuplicates(["partition", "offset"])
    )
    j = conf.join(recs, ["partition", "offset"], "left")
    return j.select(
        "attempt_id",
        "partition",
        "offset",
        F.coalesce("_found", F.lit(False)).alias("found"),
        F.coalesce(F.col("_rec_ticket") == F.col("ticket_id"), F.lit(False)).alias("ticket_match"),
    )


def pending_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Sends that never got an outcome: did the ticket reach the topic, and the lake?"""
    log = read_table(spark, tables, "delivery_log")
    pend = C.attempts(log, ["producer_id", "run_id", "ticket_id", "sent_at"], status=C.PENDING)
    topic_ids = message_tickets(spark, tables, keep=()).select("ticket_id")
    lake_ids = read_table(spark, tables, "lake_tickets").select("ticket_id")
    out = flag_membership(flag_membership(pend, "ticket_id", topic_ids, "in_topic"), "ticket_id", lake_ids, "in_lake")
    return out.select("attempt_id", "producer_id", "run_id", "ticket_id", "sent_at", "in_topic", "in_lake")


def producer_clock_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer: creation time written in its tickets minus its logged send time."""
    log = read_table(spark, tables, "delivery_log")
    att = C.attempts(log, ["producer_id", "ticket_id", "sent_at"])
    first = (
        message_tickets(spark, tables)
        .where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(F.min(F.struct("partition", "offset", "creation_date")).alias("_rec"))
    )
    j = att.join(first, "ticket_id").withColumn("_created", iso_local_as_utc(F.col("_rec.creation_date")))
    skew = j.where(F.col("_created").isNotNull()).select("producer_id", seconds_between("_created", "sent_at").alias("skew"))
    return skew.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.min("skew").alias("min_s"),
        F.max("skew").alias("max_s"),
        F.avg("skew").alias("avg_s"),
    )


def run_exit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer run: clean stop with a final audit write, and acks its audit never saved."""
    log = read_table(spark, tables, "delivery_log")
    snaps = read_table(spark, tables, "audit_snapshots")
    att = C.attempts(log, ["producer_id", "run_id", "status", "sent_at", "outcome_at"])
    last_snap = snaps.groupBy("run_id").agg(F.max("written_at").alias("last_snapshot_at"))
    # a long run holds a large share of all attempts: spread each run over RUN_SALTS join keys
    salted = last_snap.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(RUN_SALTS - 1))))
    j = att.withColumn("_salt", F.pmod(F.hash("attempt_id"), F.lit(RUN_SALTS))).join(salted, ["run_id", "_salt"], "left")
    unsaved = (F.col("status") == C.CONFIRMED) & (
        F.col("last_snapshot_at").isNull() | (F.col("outcome_at") > F.col("last_snapshot_at"))
    )
    agg = j.groupBy("producer_id", "run_id").agg(
        F.max(C.last_event()).alias("last_event"),
        F.max("last_snapshot_at").alias("last_snapshot_at"),
        F.count_if(unsaved).alias("unsaved_confirmed"),
    )
    clean = F.coalesce(F.col("last_snapshot_at") >= F.col("last_event"), F.lit(False))
    return agg.select("producer_id", "run_id", "last_event", "last_snapshot_at", clean.alias("clean_stop"), "unsaved_confirmed")


RUN_EXIT_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT attempt_id, producer_id, run_id, status, sent_at, outcome_at FROM delivery_log),
s AS (SELECT run_id, max(written_at) AS last_snapshot_at FROM audit_snapshots GROUP BY run_id)
SELECT a.producer_id, a.run_id, max(greatest(a.sent_at, a.outcome_at)) AS last_event,
       max(s.last_snapshot_at) AS last_snapshot_at,
       coalesce(max(s.last_snapshot_at) >= max(greatest(a.sent_at, a.outcome_at)), false) AS clean_stop,
       count(*) FILTER (WHERE a.status = 'confirmed'
                        AND (s.last_snapshot_at IS NULL OR a.outcome_at > s.last_snapshot_at)) AS unsaved_confirmed
FROM a LEFT JOIN s ON a.run_id = s.run_id
GROUP BY a.producer_id, a.run_id
"""


def hourly_delivery_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per producer and UTC hour of sending: attempts, confirmations, errors, attempts still
    without outcome, and the error rate; a rising rate flags broker trouble early."""
    log = read_table(spark, tables, "delivery_log")
    a = C.attempts(log, ["producer_id", "status", "sent_at"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600).alias("hour")
    agg = a.groupBy("producer_id", hour).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == C.CONFIRMED).alias("confirmed"),
        F.count_if(F.col("status") == C.ERROR).alias("errors"),
        F.count_if(F.col("status") == C.PENDING).alias("pending"),
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("attempts"))


HOURLY_DELIVERY_RATES_SQL = """
SELECT producer_id, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       CAST(count(*) FILTER (WHERE status = 'error') AS DOUBLE) / count(*) AS error_rate
FROM (SELECT DISTINCT attempt_id, producer_id, status, sent_at FROM delivery_log)
GROUP BY 1, 2
"""
