"""Reconciliation of confirmed sends against stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.functions.health import AUDIT_BATCH_SIZE, health_status


def count_stored(lake: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stored lake rows per `keys` (one global row without keys): repeats, all-NULL tickets
    and rows nobody sent are all counted. A count reads no lake column."""
    return lake.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored"))


def reconcile(
    confirmed: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    audit_batch_size: int = AUDIT_BATCH_SIZE,
) -> DataFrame:
    """Join per-key confirmed and stored counts, a missing side counting 0, and classify.

    `confirmed` has keys + confirmed and `stored` keys + stored, one row per key each
    (already aggregated, so the join moves one row per key). Keys match null-safely:
    a NULL key is its own group on both sides.
    """
    if not keys:
        # one global row each: combine them with a scalar subquery, not a join
        total_stored = stored.agg(F.coalesce(F.sum("stored"), F.lit(0))).scalar()
        out = confirmed.agg(F.coalesce(F.sum("confirmed"), F.lit(0)).cast("long").alias("confirmed")).select(
            "confirmed", total_stored.cast("long").alias("stored")
        )
        return classify(out, audit_batch_size)
    c = confirmed.alias("c")
    s = stored.alias("s")
    cond = None
    for k in keys:
        e = F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = e if cond is None else cond & e
    joined = c.join(s, on=cond, how="full")
    conf = F.coalesce(F.col("c.confirmed"), F.lit(0)).cast("long")
    stor = F.coalesce(F.col("s.stored"), F.lit(0)).cast("long")
    out = joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        conf.alias("confirmed"),
        stor.alias("stored"),
    )
    return classify(out, audit_batch_size)


def classify(df: DataFrame, audit_batch_size: int = AUDIT_BATCH_SIZE) -> DataFrame:
    """Add diff = confirmed - stored and the health status."""
    return df.withColumn("diff", F.col("confirmed") - F.col("stored")).withColumn(
        "status", health_status("confirmed", "stored", audit_batch_size)
    )
