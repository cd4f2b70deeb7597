"""Order-dependent operators over groups that may be too large for one task.

A window partitioned only by a group key (a topic partition, an audit file, a producer)
puts the whole group in one task; one hot group then bounds the job. These operators
split each group into ranges of a monotone `bucket` (an offset range, an hour), run the
window inside each (group, bucket), and carry the one value the next bucket needs through
a small per-bucket table (one row per bucket, not per record). The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add `out`: `value` of the previous row of the same `by` group in `order` (ascending,
    unique within the group), NULL for the first row.

    `bucket` must not decrease along `order`."""
    b = df.withColumn("_bk", bucket)
    row = F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))
    w = Window.partitionBy(*by, "_bk").orderBy(*order)
    within = b.withColumn("_lag_row", F.lag(row).over(w))
    last_in_bucket = b.groupBy(*by, "_bk").agg(F.max(row).alias("_last"))
    wb = Window.partitionBy(*by).orderBy("_bk")
    carry = last_in_bucket.select(*by, "_bk", F.lag("_last").over(wb).alias("_lag_carry"))
    joined = within.join(carry, on=[*by, "_bk"], how="left")
    prev = F.when(F.col("_lag_row").isNotNull(), F.col("_lag_row._v")).otherwise(F.col("_lag_carry._v"))
    return joined.withColumn(out, prev).drop("_bk", "_lag_row", "_lag_carry")


def max_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add `out`: the largest `value` over earlier rows of the same `by` group in `order`
    (and the row itself when `inclusive`); NULL when there is none.

    `bucket` must not decrease along `order`."""
    b = df.withColumn("_bk", bucket)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*by, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = b.withColumn("_max_row", F.max(value).over(w))
    per_bucket = b.groupBy(*by, "_bk").agg(F.max(value).alias("_max_bk"))
    wb = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*by, "_bk", F.max("_max_bk").over(wb).alias("_max_carry"))
    joined = within.join(carry, on=[*by, "_bk"], how="left")
    return joined.withColumn(out, F.greatest("_max_row", "_max_carry")).drop("_bk", "_max_row", "_max_carry")


def latest_before(
    points: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    point_time: str,
    event_time: str,
    event_value: Column,
    bucket_of_time,
    out: str,
) -> DataFrame:
    """As-of join: for each point, the greatest `event_value` among events of the same `by`
    strictly before `point_time` (NULL when none).

    `event_value` should be a struct led by the event time (and a tie-breaker), so the
    greatest one is the latest event. Points and events are merged into one ordered stream;
    `bucket_of_time` maps a time column to its range bucket.
    """
    ev_type = events.select(event_value.alias("_ev")).schema["_ev"].dataType
    point_cols = points.columns
    p = points.select(
        *[F.col(k) for k in by],
        F.struct(*[F.col(c) for c in point_cols]).alias("_point"),
        F.col(point_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(ev_type).alias("_ev"),
    )
    pt_type = p.schema["_point"].dataType
    e = events.select(
        *[F.col(k) for k in by],
        F.lit(None).cast(pt_type).alias("_point"),
        F.col(event_time).alias("_t"),
        F.lit(1).alias("_kind"),
        event_value.alias("_ev"),
    )
    # at equal times a point sorts before events, so only strictly earlier events count
    merged = max_before(p.unionByName(e), by, ["_t", "_kind"], "_ev", bucket_of_time(F.col("_t")), "_best", inclusive=True)
    return merged.where(F.col("_kind") == 0).select("_point.*", F.col("_best").alias(out))
