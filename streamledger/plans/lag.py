"""How far ingestion was behind, over time: confirmed tickets that the lake did not hold yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.operators import counters as C
from streamledger.sources.tables import read_table

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _start(at: str, length: int) -> Column:
    """The start of the UTC second or hour that microsecond `at` lies in."""
    return F.col(at) - F.pmod(F.col(at), F.lit(length))


def ticket_waits(log: DataFrame, lake: DataFrame) -> DataFrame:
    """When each confirmed ticket was `due` in the lake and when it `arrived`, in microseconds.

    It is due at its first confirmation. It arrives with its first stored row, or when due if
    the row is older; NULL if it was never stored."""
    confirmed = log.where(F.col("status") == C.CONFIRMED).groupBy("ticket_id").agg(F.min(F.unix_micros(F.coalesce("outcome_at", "sent_at"))).alias("due"))
    stored = lake.groupBy("ticket_id").agg(F.min(F.unix_micros("last_processed_at")).alias("at"))
    arrived = F.when(F.col("at").isNotNull(), F.greatest("at", "due"))
    return confirmed.join(stored, "ticket_id", "left").select("due", arrived.alias("arrived"))


def lag_by_hour(waits: DataFrame) -> DataFrame:
    """Per UTC hour, idle ones included: tickets due and arrived, those still waiting at its end
    and how many of these never arrive, the most that waited at any one time, and the longest
    wait of those that arrived.

    Running sums go from the moments of a second to the seconds of an hour and to the hours, so
    no window holds more than that, however many tickets there are."""
    due = F.struct(F.col("due").alias("at"), F.lit(1).alias("due"), F.lit(0).alias("arrived"), F.col("arrived").isNull().cast("int").alias("lost"), F.lit(None).cast("long").alias("wait"))
    arrival = F.struct(F.col("arrived").alias("at"), F.lit(0).alias("due"), F.lit(1).alias("arrived"), F.lit(0).alias("lost"), (F.col("arrived") - F.col("due")).alias("wait"))
    events = waits.select(F.explode(F.array(due, arrival)).alias("e")).select("e.*").where("at is not null")

    totals = [F.sum(c).alias(c) for c in ("due", "arrived", "lost")]
    longest = F.max("wait").alias("wait")
    moments = events.groupBy("at").agg(*totals, longest).withColumn("second", _start("at", SECOND))
    within = F.sum(F.col("due") - F.col("arrived")).over(Window.partitionBy("second").orderBy("at"))
    seconds = moments.withColumn("peak", within).groupBy("second").agg(*totals, longest, F.max("peak").alias("peak"), F.min("at").alias("first"))
    seconds = seconds.withColumn("hour", _start("second", HOUR))
    behind = lambda window: F.coalesce(F.sum(F.col("due") - F.col("arrived")).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peak = behind(Window.partitionBy("hour").orderBy("second")) + F.col("peak")
    hours = seconds.withColumn("peak", peak).groupBy("hour").agg(*totals, longest, F.max("peak").alias("peak"), F.min("first").alias("first"))

    span = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null")
    every = span.select(F.explode(F.sequence("a", "b", F.lit(HOUR))).alias("hour")).join(hours, "hour", "left").fillna(0, ["due", "arrived", "lost"])
    in_order = Window.orderBy("hour")  # one row an hour
    before, to_here = behind(in_order), in_order.rowsBetween(Window.unboundedPreceding, 0)
    # what waited before still does in the first microsecond, unless something happens in it
    most = F.when(F.col("first") == F.col("hour"), before + F.col("peak")).otherwise(before + F.greatest(F.lit(0), F.coalesce("peak", F.lit(0))))
    return every.select(
        F.timestamp_micros("hour").alias("hour"), "due", "arrived", (before + F.col("due") - F.col("arrived")).alias("waiting"),
        F.sum("lost").over(to_here).alias("lost"), most.alias("max_waiting"), (F.col("wait") / SECOND).alias("max_wait_seconds"),
    )


def ingest_lag_history(spark: SparkSession, tables: str) -> DataFrame:
    """Hour by hour, how many confirmed tickets were not in the lake yet, and for how long."""
    return lag_by_hour(ticket_waits(read_table(spark, tables, "delivery_log"), read_table(spark, tables, "lake_tickets")))


INGEST_LAG_HISTORY_SQL = """
WITH t AS (SELECT ticket_id, min(epoch_us(coalesce(outcome_at, sent_at))) AS due
           FROM delivery_log WHERE status = 'confirmed' GROUP BY 1),
s AS (SELECT ticket_id, min(epoch_us(last_processed_at)) AS us FROM lake_tickets GROUP BY 1),
w AS (SELECT due, CASE WHEN us IS NOT NULL THEN greatest(us, due) END AS arrived FROM t LEFT JOIN s USING (ticket_id)),
h AS (SELECT unnest(range(min(due) // 3600000000, max(greatest(due, coalesce(arrived, due))) // 3600000000 + 1)) * 3600000000 AS h FROM w),
e AS (SELECT due AS us, 1 AS d, 0 AS a, (arrived IS NULL)::INT AS l, NULL AS wait FROM w
      UNION ALL SELECT arrived, 0, 1, 0, arrived - due FROM w WHERE arrived IS NOT NULL
      UNION ALL SELECT h, 0, 0, 0, NULL FROM h),
m AS (SELECT us, sum(d) AS d, sum(a) AS a, sum(l) AS l, max(wait) AS wait FROM e GROUP BY us),
r AS (SELECT *, sum(d - a) OVER (ORDER BY us) AS waiting, sum(l) OVER (ORDER BY us) AS lost FROM m)
SELECT make_timestamptz(us // 3600000000 * 3600000000) AS hour, sum(d)::BIGINT AS due, sum(a)::BIGINT AS arrived,
       arg_max(waiting, us)::BIGINT AS waiting, arg_max(lost, us)::BIGINT AS lost, max(waiting)::BIGINT AS max_waiting,
       max(wait) / 1000000 AS max_wait_seconds
FROM r GROUP BY 1
"""
