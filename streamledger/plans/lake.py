"""Jobs over the ticket lake: duplicates, a deduplicated view, workload and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.tickets import LAKE_COLUMNS
from streamledger.functions.times import iso_local_as_utc, seconds_between
from streamledger.operators.quantiles import quantile_summary
from streamledger.sources import fs
from streamledger.sources.tables import read_table

_CONTENT_COLUMNS = ("ticket_id", "client_id", "creation_date", "request", "type", "priority", "support_team")


def lake_duplicate_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets stored more than once: how many rows, in how many micro-batches, and whether
    the copies are identical apart from the processing time."""
    lake = read_table(spark, tables, "lake_tickets")
    content = F.struct(*[F.col(c) for c in _CONTENT_COLUMNS])
    agg = (
        lake.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("last_processed_at").alias("batches"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
    )
    # structs order field by field with NULL lowest, so min equals max only when all rows are equal
    return agg.where(F.col("rows") >= 2).select("ticket_id", "rows", "batches", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


LAKE_DUPLICATE_TICKETS_SQL = """
SELECT ticket_id, count(*) AS rows, count(DISTINCT last_processed_at) AS batches,
       count(DISTINCT (client_id, creation_date, request, type, priority, support_team)) = 1 AS identical
FROM lake_tickets WHERE ticket_id IS NOT NULL
GROUP BY ticket_id HAVING count(*) >= 2
"""


def dedup_lake(lake: DataFrame) -> DataFrame:
    """One row per non-NULL ticket_id: its earliest stored copy, and the number of copies.

    Among copies stored at the same time the smallest by (creation_date, request, type,
    priority, client_id, support_team) wins, NULL first. A min over a struct is a partial
    aggregate, so duplicates collapse map-side.
    """
    first = F.min(
        F.struct("last_processed_at", "creation_date", "request", "type", "priority", "client_id", "support_team")
    )
    agg = lake.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(first.alias("_r"), F.count(F.lit(1)).alias("copies"))
    return agg.select("ticket_id", *[F.col(f"_r.{c}").alias(c) for c in LAKE_COLUMNS[1:]], "copies")


def lake_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Write the deduplicated lake and return it as written."""
    out = fs.job_dir(spark, "lake_dedup") + "/lake"
    dedup_lake(read_table(spark, tables, "lake_tickets")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LAKE_DEDUP_SQL = """
SELECT ticket_id, client_id, creation_date, request, type, priority, support_team, last_processed_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY ticket_id) AS copies,
             row_number() OVER (PARTITION BY ticket_id
                                ORDER BY last_processed_at, creation_date NULLS FIRST, request NULLS FIRST,
                                         type NULLS FIRST, priority NULLS FIRST, client_id NULLS FIRST,
                                         support_team NULLS FIRST) AS pick
      FROM lake_tickets WHERE ticket_id IS NOT NULL)
WHERE pick = 1
"""


def lake_counts_by_team_priority(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows per support team and priority."""
    lake = read_table(spark, tables, "lake_tickets")
    return lake.groupBy("support_team", "priority").agg(F.count(F.lit(1)).alias("rows"))


LAKE_COUNTS_BY_TEAM_PRIORITY_SQL = """
SELECT support_team, priority, count(*) AS rows FROM lake_tickets GROUP BY support_team, priority
"""


def client_ticket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per client: stored rows, distinct tickets and the processing time range."""
    lake = read_table(spark, tables, "lake_tickets")
    return lake.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.min("last_processed_at").alias("first_processed_at"),
        F.max("last_processed_at").alias("last_processed_at"),
    )


CLIENT_TICKET_COUNTS_SQL = """
SELECT client_id, count(*) AS rows, count(DISTINCT ticket_id) AS tickets,
       min(last_processed_at) AS first_processed_at, max(last_processed_at) AS last_processed_at
FROM lake_tickets GROUP BY client_id
"""


def ingest_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per support team: creation-to-storage latency quantiles in seconds."""
    lake = read_table(spark, tables, "lake_tickets")
    created = iso_local_as_utc(F.col("creation_date"))
    lat = lake.select("support_team", seconds_between("last_processed_at", created).alias("latency")).where(
        F.col("latency").isNotNull()
    )
    return quantile_summary(
        lat, ["support_team"], "latency", (0.5, 0.95, 0.99), ("p50_s", "p95_s", "p99_s"), "rows_used", "max_s"
    )
