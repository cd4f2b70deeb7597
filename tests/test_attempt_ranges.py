"""Counters that remember attempts as ranges of ids."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from frames import spark_rows
from streamledger.plans.delivery import producer_totals
from streamledger.streaming.attempt_ranges import add_to_ranges, attempt_range_counters, read_ranged_counters, start_ranged_counters
from streamledger.streaming.runner import DRAIN, await_drained


def test_ranges_match_a_set():
    r = random.Random(1)
    for _ in range(200):
        first = end = np.zeros(0, np.int64)
        seen = set()
        for _ in range(6):
            numbers = r.sample(range(-20, 40), r.randint(0, 20))
            first, end, new = add_to_ranges(first, end, np.array(numbers, np.int64))
            assert [n for n, x in zip(numbers, new, strict=True) if x] == [n for n in numbers if n not in seen]
            seen |= set(numbers)
            assert [n for a, b in zip(first, end, strict=True) for n in range(a, b)] == sorted(seen)
            assert all(a > b for a, b in zip(first[1:], end[:-1], strict=True))


def test_late_copies_count_once_and_state_follows_gaps(spark, small, scratch):
    log = pq.read_table(f"{small}/delivery_log.parquet")
    half = log.num_rows // 2
    source, out, checkpoint = f"{scratch}/log", f"{scratch}/out", f"{scratch}/checkpoint"
    schema = spark.read.parquet(f"{small}/delivery_log.parquet").schema

    def drain():
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        await_drained(start_ranged_counters(rows, out, checkpoint, lanes=2, trigger=DRAIN))

    scratch_log = Path(source)
    scratch_log.mkdir()
    pq.write_table(log.slice(0, half), scratch_log / "a.parquet")
    drain()
    pq.write_table(log.slice(half), scratch_log / "b.parquet")
    drain()
    pq.write_table(log, scratch_log / "c.parquet")  # a copy of every attempt, after a restart
    drain()
    assert spark_rows(read_ranged_counters(spark, out)) == spark_rows(producer_totals(spark.read.parquet(f"{small}/delivery_log.parquet")))

    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "seen").load()
    ranges = sum(len(r.value["first"]) for r in state.collect())
    producers = len(set(log["producer_id"].to_pylist()))
    assert 0 < ranges <= 4 * producers < log.num_rows / 10


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_equals_the_batch_counters(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert spark_rows(attempt_range_counters(spark, tables)) == spark_rows(producer_totals(spark.read.parquet(f"{tables}/delivery_log.parquet")))


def test_empty_stream(spark, scratch):
    assert read_ranged_counters(spark, f"{scratch}/none").collect() == []
