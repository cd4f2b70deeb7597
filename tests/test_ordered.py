"""Bucketed ordered operators against plain Python, with buckets small enough that most
answers cross a bucket boundary."""

import random

from pyspark.sql import functions as F

from streamledger.operators.ordered import latest_before, max_before, previous_in_order


def make_rows(seed=7, groups=3, n=400):
    rnd = random.Random(seed)
    out = []
    for g in range(groups):
        offs = sorted(rnd.sample(range(0, n * 3), n if g else n // 4))
        for o in offs:
            out.append((g, o, rnd.choice([None, rnd.randint(0, 1000)])))
    return out


def test_previous_in_order_crosses_buckets(spark):
    data = make_rows()
    df = spark.createDataFrame(data, "g int, o long, v int")
    got = previous_in_order(df, ["g"], ["o"], "v", F.floor(F.col("o") / 7), "prev")
    got = {(r.g, r.o): r.prev for r in got.collect()}
    want = {}
    for g in {d[0] for d in data}:
        prev = None
        for _, o, v in sorted(d for d in data if d[0] == g):
            want[(g, o)] = prev
            prev = v
    assert got == want


def test_max_before_crosses_buckets(spark):
    data = make_rows(seed=11)
    df = spark.createDataFrame(data, "g int, o long, v int")
    for inclusive in (False, True):
        got = max_before(df, ["g"], ["o"], "v", F.floor(F.col("o") / 5), "m", inclusive=inclusive)
        got = {(r.g, r.o): r.m for r in got.collect()}
        want = {}
        for g in {d[0] for d in data}:
            seen = []
            for _, o, v in sorted(d for d in data if d[0] == g):
                pool = seen + ([v] if inclusive and v is not None else [])
                want[(g, o)] = max(pool) if pool else None
                if v is not None:
                    seen.append(v)
        assert got == want


def test_latest_before_is_strict_and_exact(spark):
    rnd = random.Random(3)
    events = [(rnd.randint(1, 2), rnd.randint(0, 500), i) for i in range(300)]
    points = [(rnd.randint(1, 3), rnd.randint(0, 520), 1000 + i) for i in range(60)]
    points.append((1, events[0][1] if events[0][0] == 1 else 0, 9999))
    ev = spark.createDataFrame(events, "g int, t long, id int")
    pt = spark.createDataFrame(points, "g int, t long, pid int")
    got = latest_before(pt, ev, ["g"], "t", "t", F.struct("t", "id"), lambda c: F.floor(c / 16), "best")
    got = {r.pid: (tuple(r.best) if r.best is not None else None) for r in got.collect()}
    want = {}
    for g, t, pid in points:
        c = [(et, eid) for eg, et, eid in events if eg == g and et < t]
        want[pid] = max(c) if c else None
    assert got == want


def test_consecutive_ids_span_partitions(spark):
    from streamledger.operators.numbering import with_consecutive_ids

    df = spark.range(0, 1000, numPartitions=7).persist()
    got = with_consecutive_ids(df, 50, "n").collect()
    assert sorted(r.n for r in got) == list(range(50, 1050))
    assert len({(r.id, r.n) for r in got}) == 1000
