"""Pipeline health: confirmed sends against stored lake rows, overall and per key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.health import AUDIT_BATCH_SIZE, health_status
from streamledger.functions.tickets import support_team
from streamledger.functions.times import utc_day
from streamledger.operators import counters as C
from streamledger.operators.audit import NOT_STARTED, OK, READ_ERROR, audit_current_state, with_audit_fields
from streamledger.operators.reconcile import count_stored, reconcile
from streamledger.sources import fs
from streamledger.sources.audit_files import read_audit_documents, read_audit_files
from streamledger.sources.lake import count_lake
from streamledger.sources.tables import read_table, table_path

#: Gives the stored rows and the state of a lake.
LakeCount = Callable[[SparkSession, str], tuple[int, str]]
AUDIT_WRITES_SCHEMA = "snapshot_id long, producer_id long, run_id long, path string, written_at timestamp, body string"
REPORT_COLUMNS = ("confirmed", "stored", "diff", "status", "audit_state", "lake_state", "audit_time", "checked_at")


def health_report_frame(
    spark: SparkSession,
    snapshots: DataFrame,
    lake_path: str,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
    count: LakeCount = count_lake,
) -> DataFrame:
    """The monitor's one-row report from the audit writes and the lake folder.

    confirmed sums the current audit files (damaged ones count 0); stored counts every
    committed lake row. A missing or unreadable lake is a state with stored 0, not an error.
    The lake is counted by `count` when the report is built, so its state is known then.
    """
    cur = audit_current_state(snapshots)
    latest = F.struct("written_at", "snapshot_id", "audit_time")
    return _report(spark, cur, latest, lake_path, audit_batch_size, count)


def file_health_report(
    spark: SparkSession,
    audit_paths: list[str],
    lake_path: str,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
    count: LakeCount = count_lake,
) -> DataFrame:
    """The same report over audit files overwritten in place (one per producer).

    A missing file is NOT_STARTED, a damaged one READ_ERROR; either counts 0 confirmed.
    With several files the readable one with the latest update text gives the audit time.
    """
    cur = read_audit_files(spark, audit_paths).withColumn(
        "_missing", F.col("audit_state") == NOT_STARTED
    )
    present = cur.where(~F.col("_missing"))
    latest = F.struct("last_update", "audit_time")
    return _report(spark, present, latest, lake_path, audit_batch_size, count)


def documents_health_report(
    spark: SparkSession,
    audit_root: str,
    lake_path: str,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
    count: LakeCount = count_lake,
) -> DataFrame:
    """The same report over the audit documents that `write_audit_documents` keeps under
    `audit_root`; NOT_STARTED before the first complete version."""
    cur = with_audit_fields(read_audit_documents(spark, audit_root).select("producer_id", F.col("value").alias("body")))
    return _report(spark, cur, F.struct("last_update", "audit_time"), lake_path, audit_batch_size, count)


def _report(spark: SparkSession, cur: DataFrame, latest, lake_path: str, audit_batch_size: int, count: LakeCount) -> DataFrame:
    summary = cur.agg(
        F.count(F.lit(1)).alias("_paths"),
        F.coalesce(F.sum("confirmed"), F.lit(0)).cast("long").alias("confirmed"),
        F.count_if(F.col("audit_state") != OK).alias("_bad"),
        F.max(F.when(F.col("audit_state") == OK, latest)).alias("_latest"),
    )
    stored_rows, lake_state = count(spark, lake_path)
    stored = F.lit(stored_rows)
    audit_state = (
        F.when(F.col("_paths") == 0, F.lit(NOT_STARTED)).when(F.col("_bad") > 0, F.lit(READ_ERROR)).otherwise(F.lit(OK))
    )
    out = summary.select("confirmed", stored.cast("long").alias("stored"), "_paths", "_bad", "_latest")
    return out.select(
        "confirmed",
        "stored",
        (F.col("confirmed") - F.col("stored")).alias("diff"),
        health_status("confirmed", "stored", audit_batch_size).alias("status"),
        audit_state.alias("audit_state"),
        F.lit(lake_state).alias("lake_state"),
        F.col("_latest.audit_time").alias("audit_time"),
        F.current_timestamp().alias("checked_at"),
    )


def audit_writes(spark: SparkSession, tables: str) -> DataFrame:
    """The table of audit writes; empty while no producer has written one."""
    if not fs.exists(spark, table_path(tables, "audit_snapshots")):
        return spark.createDataFrame([], AUDIT_WRITES_SCHEMA)
    return read_table(spark, tables, "audit_snapshots")


def lake_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """The health report over the audit writes and the lake table of a tables folder."""
    return health_report_frame(spark, audit_writes(spark, tables), table_path(tables, "lake_tickets"))


def confirmed_by(log: DataFrame, key: str, key_expr=None) -> DataFrame:
    """Confirmed attempts (once per attempt_id) counted per key."""
    cols = ["type", "client_id"]
    conf = C.attempts(log, cols, status=C.CONFIRMED)
    if key_expr is not None:
        conf = conf.withColumn(key, key_expr)
    return conf.groupBy(key).agg(F.count(F.lit(1)).alias("confirmed"))


def _reconcile_on(spark: SparkSession, tables: str, key: str, key_expr=None) -> DataFrame:
    log = read_table(spark, tables, "delivery_log")
    lake = read_table(spark, tables, "lake_tickets")
    out = reconcile(confirmed_by(log, key, key_expr), count_stored(lake, [key]), [key])
    return out.select(key, "confirmed", "stored", "diff", "status")


def reconcile_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed sends against stored rows per ticket type (NULL type is its own key)."""
    return _reconcile_on(spark, tables, "type")


def reconcile_by_team(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed sends (routed by their type) against stored rows per support team."""
    return _reconcile_on(spark, tables, "support_team", support_team("type"))


def reconcile_by_client(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed sends against stored rows per client."""
    return _reconcile_on(spark, tables, "client_id")


_STATUS_SQL = """CASE WHEN confirmed - stored = 0 AND confirmed > 0 THEN 'IN_SYNC'
            WHEN confirmed - stored > 0 THEN 'LAG'
            WHEN confirmed - stored < -20 THEN 'GHOST_DATA'
            WHEN confirmed - stored < 0 THEN 'SINK_AHEAD'
            ELSE 'WAITING' END"""


def _reconcile_sql(key: str, conf_key: str) -> str:
    return f"""
WITH c AS (SELECT {conf_key} AS k, count(*) AS confirmed
           FROM (SELECT DISTINCT attempt_id, type, client_id FROM delivery_log WHERE status = 'confirmed') GROUP BY 1),
s AS (SELECT {key} AS k, count(*) AS stored FROM lake_tickets GROUP BY 1),
j AS (SELECT coalesce(c.k, s.k) AS k, coalesce(c.confirmed, 0) AS confirmed, coalesce(s.stored, 0) AS stored
      FROM c FULL JOIN s ON c.k IS NOT DISTINCT FROM s.k)
SELECT k AS {key}, confirmed, stored, confirmed - stored AS diff, {_STATUS_SQL} AS status FROM j
"""


RECONCILE_BY_TYPE_SQL = _reconcile_sql("type", "type")
RECONCILE_BY_CLIENT_SQL = _reconcile_sql("client_id", "client_id")
RECONCILE_BY_TEAM_SQL = _reconcile_sql(
    "support_team",
    "CASE WHEN type IN ('Panne Matérielle', 'Problème Technique') THEN 'Support Technique' "
    "WHEN type = 'Connexion' THEN 'Support Réseau' WHEN type = 'Facturation' THEN 'Support Compta' "
    "ELSE 'Support Clientèle' END",
)


def lake_ticket_ids(lake: DataFrame) -> DataFrame:
    """Distinct non-NULL ticket ids of the lake (NULL ids match nothing)."""
    return lake.select("ticket_id").where(F.col("ticket_id").isNotNull()).distinct()


def lost_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed sends whose ticket is not in the lake."""
    log = read_table(spark, tables, "delivery_log")
    lake = read_table(spark, tables, "lake_tickets")
    conf = C.attempts(log, ["producer_id", "ticket_id", "sent_at", "partition", "offset"], status=C.CONFIRMED)
    return conf.join(lake_ticket_ids(lake), "ticket_id", "left_anti").select(
        "attempt_id", "producer_id", "ticket_id", "sent_at", "partition", "offset"
    )


LOST_TICKETS_SQL = """
SELECT DISTINCT attempt_id, producer_id, ticket_id, sent_at, "partition", "offset"
FROM delivery_log d
WHERE status = 'confirmed'
  AND NOT EXISTS (SELECT 1 FROM lake_tickets l WHERE l.ticket_id = d.ticket_id)
"""


def ghost_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Lake tickets no producer ever sent, with their row count and processing time range."""
    log = read_table(spark, tables, "delivery_log")
    lake = read_table(spark, tables, "lake_tickets")
    per_ticket = (
        lake.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("last_processed_at").alias("first_processed_at"),
            F.max("last_processed_at").alias("last_processed_at"),
        )
    )
    sent = log.select("ticket_id").distinct()
    return per_ticket.join(sent, "ticket_id", "left_anti")


GHOST_TICKETS_SQL = """
SELECT ticket_id, count(*) AS rows, min(last_processed_at) AS first_processed_at,
       max(last_processed_at) AS last_processed_at
FROM lake_tickets l
WHERE ticket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM delivery_log d WHERE d.ticket_id = l.ticket_id)
GROUP BY ticket_id
"""


def daily_delivery_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of sending: confirmed tickets, how many reached the lake, how many are lost."""
    log = read_table(spark, tables, "delivery_log")
    lake = read_table(spark, tables, "lake_tickets")
    conf = C.attempts(log, ["ticket_id", "sent_at"], status=C.CONFIRMED)
    flagged = conf.join(lake_ticket_ids(lake).withColumn("_stored", F.lit(True)), "ticket_id", "left")
    agg = flagged.groupBy(utc_day("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("confirmed"), F.count_if(F.col("_stored").isNotNull()).alias("stored")
    )
    return agg.select(
        "day",
        "confirmed",
        "stored",
        (F.col("confirmed") - F.col("stored")).alias("lost"),
        (F.col("stored") / F.col("confirmed")).alias("stored_share"),
    )


DAILY_DELIVERY_COMPLETENESS_SQL = """
WITH c AS (SELECT DISTINCT attempt_id, ticket_id, sent_at FROM delivery_log WHERE status = 'confirmed'),
f AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day,
             EXISTS (SELECT 1 FROM lake_tickets l WHERE l.ticket_id = c.ticket_id) AS stored
      FROM c)
SELECT day, count(*) AS confirmed, count(*) FILTER (WHERE stored) AS stored,
       count(*) - count(*) FILTER (WHERE stored) AS lost,
       CAST(count(*) FILTER (WHERE stored) AS DOUBLE) / count(*) AS stored_share
FROM f GROUP BY day
"""
