"""Whether keys of one table occur in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 200_000  # identifiers of some 40 bytes: about 10 MB


def flag_membership(df: DataFrame, key: str, universe: DataFrame, out: str) -> DataFrame:
    """Add boolean `out`: whether df[key] occurs among universe's `key` values.

    Only the universe's rows that match a wanted key are kept. Up to BROADCAST_KEYS wanted
    keys, counted first, are broadcast, so the universe is not shuffled; beyond that both
    sides are shuffled by the key.
    """
    wanted = df.select(key).where(F.col(key).isNotNull()).distinct()
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    found = universe.select(key).join(wanted, key, "left_semi").distinct().withColumn(out, F.lit(True))
    return df.join(found, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
