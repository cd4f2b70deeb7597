"""Following tickets through the pipeline: each one's path, and what the lake holds by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.tickets import LAKE_COLUMNS
from streamledger.functions.times import seconds_between
from streamledger.operators import counters as C
from streamledger.operators.enrich import routed_tickets
from streamledger.sources.tables import read_table

CONTENT_COLUMNS = LAKE_COLUMNS[:-1]  # all that ingestion derives from the record itself


def trace_tickets(log: DataFrame, messages: DataFrame, lake: DataFrame) -> DataFrame:
    """One row per ticket id known to the delivery log, the topic or the lake: how often it was
    sent, confirmed, published and stored, when, and how long it took to reach the lake.

    The three sources are stacked and aggregated once by ticket id, so a ticket repeated many
    times is combined before the shuffle and no source is joined to another.
    """
    attempts = C.attempts(log, ["ticket_id", "status", "sent_at", "outcome_at"])
    confirmed = F.col("status") == C.CONFIRMED
    steps = (
        attempts.select(
            "ticket_id", F.lit("sent").alias("step"), confirmed.alias("confirmed"), F.col("sent_at").alias("at"),
            F.when(confirmed, F.col("outcome_at")).alias("confirmed_at"),
        )
        .unionByName(routed_tickets(messages).select("ticket_id", F.lit("record").alias("step")), allowMissingColumns=True)
        .unionByName(
            lake.select("ticket_id", F.lit("stored").alias("step"), F.col("last_processed_at").alias("at")),
            allowMissingColumns=True,
        )
    )
    is_step = lambda name: F.col("step") == F.lit(name)
    return (
        steps.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.count_if(is_step("sent")).alias("attempts"),
            F.count_if("confirmed").alias("confirmed"),
            F.count_if(is_step("record")).alias("records"),
            F.count_if(is_step("stored")).alias("lake_rows"),
            F.min(F.when(is_step("sent"), F.col("at"))).alias("sent_at"),
            F.min("confirmed_at").alias("confirmed_at"),
            F.min(F.when(is_step("stored"), F.col("at"))).alias("stored_at"),
        )
        .withColumn("store_seconds", seconds_between("stored_at", "sent_at"))
    )


def ticket_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Follow every ticket from its first send to storage."""
    return trace_tickets(*(read_table(spark, tables, t) for t in ("delivery_log", "ticket_messages", "lake_tickets")))


def content_differences(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Ticket rows that the lake holds more or less often than ingesting `messages` would store.

    Rows are compared in every column but the processing time, NULL equal to NULL. Equal
    counts of lost and repeated tickets therefore don't hide one another. No row comes back
    exactly when the lake holds the topic's content once and nothing else.
    """
    side = lambda df, expected: df.select(
        *CONTENT_COLUMNS, F.lit(int(expected)).alias("_expected"), F.lit(int(not expected)).alias("_stored")
    )
    both = side(routed_tickets(messages), True).unionByName(side(lake, False))
    counted = both.groupBy(*CONTENT_COLUMNS).agg(F.sum("_expected").alias("expected"), F.sum("_stored").alias("stored"))
    return counted.where(F.col("expected") != F.col("stored"))


def lake_content_check(spark: SparkSession, tables: str) -> DataFrame:
    """Prove by content that the lake lost and repeated nothing of the topic."""
    return content_differences(read_table(spark, tables, "ticket_messages"), read_table(spark, tables, "lake_tickets"))


def client_overview(lake: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per client number found in any source: master data, support tickets and orders.

    Each source is reduced to one row per client before they are joined, so tickets never
    multiply orders, and a busy client is combined before the shuffle.
    """
    master = customers.where(F.col("c_custkey").isNotNull()).groupBy(F.col("c_custkey").cast("long").alias("client_id")).agg(
        F.lit(True).alias("known"), F.first("c_mktsegment").alias("segment")
    )
    support = lake.where(F.col("client_id").isNotNull()).groupBy(F.col("client_id").cast("long").alias("client_id")).agg(
        F.count_distinct("ticket_id").alias("tickets"), F.max("last_processed_at").alias("last_stored_at")
    )
    bought = orders.where(F.col("o_custkey").isNotNull()).groupBy(F.col("o_custkey").cast("long").alias("client_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("o_totalprice").alias("order_value"),
        F.max("o_orderdate").cast("date").alias("last_order"),
    )
    return master.join(support, "client_id", "full").join(bought, "client_id", "full").select(
        "client_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        "segment",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        "last_stored_at",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "order_value",
        "last_order",
    )


def client_hot_cold_view(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh support tickets of each client beside its master data and order history."""
    return client_overview(*(read_table(spark, tables, t) for t in ("lake_tickets", "customer", "orders")))


CLIENT_HOT_COLD_VIEW_SQL = """
WITH ids AS (SELECT c_custkey AS client_id FROM customer UNION SELECT client_id FROM lake_tickets
             UNION SELECT o_custkey FROM orders),
t AS (SELECT client_id, count(DISTINCT ticket_id) AS tickets, max(last_processed_at) AS last_stored_at
      FROM lake_tickets GROUP BY client_id),
o AS (SELECT o_custkey AS client_id, count(*) AS orders, sum(o_totalprice) AS order_value,
             CAST(max(o_orderdate) AS DATE) AS last_order FROM orders GROUP BY o_custkey)
SELECT ids.client_id, c_custkey IS NOT NULL AS known, c_mktsegment AS segment, coalesce(tickets, 0) AS tickets,
       last_stored_at, coalesce(orders, 0) AS orders, order_value, last_order
FROM ids LEFT JOIN customer ON c_custkey = ids.client_id LEFT JOIN t USING (client_id) LEFT JOIN o USING (client_id)
WHERE ids.client_id IS NOT NULL
"""
