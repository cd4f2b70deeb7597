"""Delivery counters computed from a delivery log instead of in-process variables.

The log holds one row per send attempt with its final status; replayed log batches
repeat whole rows, so attempts are counted once per attempt_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFIRMED = "confirmed"
ERROR = "error"
PENDING = "pending"


def attempts(log: DataFrame, columns: Sequence[str] | None = None, status: str | None = None) -> DataFrame:
    """One row per attempt_id, narrowed to `columns` before the shuffle.

    Rows sharing an attempt_id are copies, so distinct rows are distinct attempts; `distinct`
    runs as a hash aggregate, while picking one row per id would sort the log.
    `status` keeps only attempts with that final status (filter pushed to the scan).
    """
    if status is not None:
        log = log.where(F.col("status") == F.lit(status))
    if columns is not None:
        cols = list(dict.fromkeys(["attempt_id", *columns]))
        log = log.select(*cols)
    return log.distinct()


def last_event(sent_at: str = "sent_at", outcome_at: str = "outcome_at") -> Column:
    """Latest of the send time and the outcome time (the outcome may be NULL)."""
    return F.greatest(F.col(sent_at), F.col(outcome_at))


def counter_aggregates(with_pending: bool = True) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("sent_attempts"),
        F.count_if(F.col("status") == CONFIRMED).alias("confirmed"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
    ]
    if with_pending:
        aggs.append(F.count_if(F.col("status") == PENDING).alias("pending"))
    aggs += [F.min("sent_at").alias("start_time"), F.max(last_event()).alias("last_update")]
    return aggs


def delivery_counters(log: DataFrame, keys: Sequence[str] = (), with_pending: bool = True) -> DataFrame:
    """Attempts, confirmations, errors (and pending) with the time range, per `keys`.

    Two shuffles: attempt_id (dedup, map-side combined) then `keys` (partial aggregates),
    so a hot key never concentrates raw rows in one task.
    """
    a = attempts(log, [*keys, "status", "sent_at", "outcome_at"])
    return a.groupBy(*keys).agg(*counter_aggregates(with_pending))


def merge_counters(previous: DataFrame, current: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Carry totals across restarts: sum counters, keep the first start and the last update.

    `previous` and `current` must cover disjoint sets of attempts; both carry
    keys, sent_attempts, confirmed, errors, start_time, last_update.
    """
    cols = [*keys, "sent_attempts", "confirmed", "errors", "start_time", "last_update"]
    both = previous.select(*cols).unionByName(current.select(*cols))
    return both.groupBy(*keys).agg(
        F.sum("sent_attempts").alias("sent_attempts"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("errors").alias("errors"),
        F.min("start_time").alias("start_time"),
        F.max("last_update").alias("last_update"),
    )
