"""Approximate latency quantiles with exact counts and maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of 1/10000: well inside a one-percent rank tolerance.
QUANTILE_ACCURACY = 10000


def quantile_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    count_name: str,
    max_name: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per `keys`: exact row count, approximate quantiles of `value`, exact maximum.

    percentile_approx keeps a mergeable sketch per group and task, so a hot key is
    summarised map-side instead of being collected into one task.
    """
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        q.alias("_q"),
        F.max(value).cast("double").alias(max_name),
    )
    return agg.select(
        *keys,
        count_name,
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
        max_name,
    )
