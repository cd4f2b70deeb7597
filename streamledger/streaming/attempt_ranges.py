"""Running delivery counters that remember the attempts they have seen as ranges of ids.

Producers number their attempts, so the ids of a long run are one range, however many they
are. State grows with the gaps between ranges, not with the attempts, and a copy of an attempt
that arrives months later still counts once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from streamledger.operators.counters import CONFIRMED, ERROR, last_event
from streamledger.plans.delivery import COUNTER_COLUMNS
from streamledger.session import DEFAULTS
from streamledger.sources import fs
from streamledger.sources.tables import stream_table
from streamledger.streaming.runner import DRAIN, PACK_EVERY, await_drained, read_latest_per_key, versioned_writer, with_trigger

#: Parts into which each producer's attempts are dealt, so that a busy one takes several tasks.
LANES = 16
TOTALS = "sent_attempts bigint, confirmed bigint, errors bigint, start_time bigint, last_update bigint"
_EMPTY = np.zeros(0, np.int64)


def add_to_ranges(first: np.ndarray, end: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add distinct numbers to ranges (first, end exclusive) that are in order and apart.

    Returns the new ranges, with touching ones joined, and which numbers were not in any."""
    at = np.searchsorted(first, numbers, "right") - 1
    new = at < 0
    new[~new] = numbers[~new] >= end[at[~new]]
    fresh = numbers[new]
    first, end = np.sort(np.concatenate([first, fresh])), np.sort(np.concatenate([end, fresh + 1]))
    apart = first[1:] != end[:-1]
    return first[np.append(True, apart)[: len(first)]], end[np.append(apart, True)[: len(end)]], new


class AttemptCounter(StatefulProcessor):
    """Counts the attempts of one key and lane that it has not seen before."""

    def __init__(self, keys: Sequence[str]):
        self.columns = [*keys, *COUNTER_COLUMNS]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "first array<bigint>, end array<bigint>")
        self._totals = handle.getValueState("totals", TOTALS)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        first, end = (np.array(x, np.int64) for x in self._seen.get()) if self._seen.exists() else (_EMPTY, _EMPTY)
        sent, confirmed, errors, start, last = self._totals.get() if self._totals.exists() else (0, 0, 0, None, None)
        for part in rows:
            part = part.drop_duplicates("place")
            first, end, new = add_to_ranges(first, end, part["place"].to_numpy(np.int64))
            part = part[new]
            sent += len(part)
            confirmed += int((part["status"] == CONFIRMED).sum())
            errors += int((part["status"] == ERROR).sum())
            start = min([int(t) for t in (start, part["sent"].min()) if pd.notna(t)], default=None)
            last = max([int(t) for t in (last, part["last"].max()) if pd.notna(t)], default=None)
        totals = (sent, confirmed, errors, start, last)
        self._seen.update((first.tolist(), end.tolist()))
        self._totals.update(totals)
        yield pd.DataFrame([(*key, *totals)], columns=self.columns, dtype=object)

    def close(self) -> None:
        pass


def ranged_counters(log: DataFrame, keys: Sequence[str] = ("producer_id",), lanes: int = LANES) -> DataFrame:
    """Totals so far for each of `keys` and each lane (`lane`) with new rows, from a streamed
    delivery log. Attempts without an id can't be told apart: each key counts one of them."""
    placed = log.select(
        *keys,
        F.coalesce(F.expr(f"pmod(attempt_id, {lanes})"), F.lit(-1)).cast("int").alias("lane"),
        F.coalesce(F.expr(f"(attempt_id - pmod(attempt_id, {lanes})) div {lanes}"), F.lit(0)).alias("place"),
        "status",
        F.unix_micros("sent_at").alias("sent"),
        F.unix_micros(last_event()).alias("last"),
    )
    key_fields = ", ".join(f"`{k}` {placed.schema[k].dataType.simpleString()}" for k in (*keys, "lane"))
    counted = placed.groupBy(*keys, "lane").transformWithStateInPandas(AttemptCounter([*keys, "lane"]), f"{key_fields}, {TOTALS}", "Update", "None")
    return counted.withColumns({c: F.timestamp_micros(c) for c in ("start_time", "last_update")})


def start_ranged_counters(
    log: DataFrame,
    out: str,
    checkpoint: str,
    keys: Sequence[str] = ("producer_id",),
    lanes: int = LANES,
    trigger: Mapping[str, object] | None = None,
    pack_every: int = PACK_EVERY,
) -> StreamingQuery:
    """Update the counters after every micro-batch; changed lanes go to `out/batch_id=N`.
    A checkpoint holds for the number of lanes that it was begun with."""
    w = (
        ranged_counters(log, keys, lanes)
        .writeStream.outputMode("update")
        .foreachBatch(versioned_writer(out, [*keys, "lane"], pack_every))
        .option("checkpointLocation", checkpoint)
    )
    # this kind of state needs RocksDB; a query keeps the settings that it was started with
    conf, name = log.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, DEFAULTS[name])
    try:
        return with_trigger(w, trigger).start()
    finally:
        conf.set(name, before)


def read_ranged_counters(spark: SparkSession, out: str, keys: Sequence[str] = ("producer_id",)) -> DataFrame:
    """The latest counters of every key: the sum of its lanes (empty before the first batch)."""
    empty = ", ".join([*(f"{k} bigint" for k in keys), "lane int", "sent_attempts bigint, confirmed bigint, errors bigint, start_time timestamp, last_update timestamp"])
    lanes = read_latest_per_key(spark, out, [*keys, "lane"], COUNTER_COLUMNS, empty)
    sums = [F.sum(c).alias(c) for c in ("sent_attempts", "confirmed", "errors")]
    return lanes.groupBy(*keys).agg(*sums, F.min("start_time").alias("start_time"), F.max("last_update").alias("last_update"))


def attempt_range_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the delivery log through counters that keep ranges of attempt ids; return the final values."""
    root = fs.job_dir(spark, "attempt_range_counters")
    q = start_ranged_counters(stream_table(spark, tables, "delivery_log"), f"{root}/counters", f"{root}/checkpoint", trigger=DRAIN)
    await_drained(q)
    return read_ranged_counters(spark, f"{root}/counters")
