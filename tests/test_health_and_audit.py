"""Health statuses, audit documents and time-of-day text on hand-built rows."""

import json

import pytest

from streamledger.functions.health import health_status
from streamledger.functions.times import iso_local_as_utc, time_of_day_text, utc_iso
from streamledger.plans.health import health_report_frame
from streamledger.sources.audit_files import read_audit_files

BOUNDARIES = [
    (0, 0, "WAITING"),
    (100, 100, "IN_SYNC"),
    (100, 99, "LAG"),
    (100, 0, "LAG"),
    (100, 101, "SINK_AHEAD"),
    (100, 120, "SINK_AHEAD"),
    (100, 121, "GHOST_DATA"),
    (0, 20, "SINK_AHEAD"),
    (0, 21, "GHOST_DATA"),
]


def test_status_boundaries(spark):
    df = spark.createDataFrame([(c, s) for c, s, _ in BOUNDARIES], "c long, s long")
    got = [r.st for r in df.select(health_status("c", "s").alias("st")).collect()]
    assert got == [b[2] for b in BOUNDARIES]


def test_time_of_day(spark):
    texts = ["2024-01-01T10:00:00.5", "2024-01-01T10:00:00", "no capital t here", "aTbTc", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.x for r in df.select(time_of_day_text("t").alias("x")).collect()] == [
        "10:00:00", "10:00:00", "no capital t here", "b", None,
    ]


def test_iso_local_parse_is_strict(spark):
    texts = ["2024-01-01T10:00:00", "2024-01-01T10:00:00.5", "2024-01-01T10:00:00.123456",
             "2024-01-01T10:00:00.1234567", "2024-01-01T10:00:00+01:00", "2024-01-01 10:00:00",
             "2024-02-30T10:00:00", "2024-01-01T10:00:00\n", " 2024-01-01T10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(utc_iso(iso_local_as_utc("t")).alias("x")).collect()]
    assert got == ["2024-01-01T10:00:00.000000", "2024-01-01T10:00:00.500000", "2024-01-01T10:00:00.123456",
                   None, None, None, None, None, None, None]


def test_utc_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-07-01T10:00:00",)], "t string")
    before = df.select(utc_iso(iso_local_as_utc("t")).alias("x")).first().x
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        after = df.select(utc_iso(iso_local_as_utc("t")).alias("x")).first().x
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "2024-07-01T10:00:00.000000"


# a made-up audit document; the cases below damage it on purpose
GOOD = json.dumps({"last_update": "2024-01-01T10:00:00.5", "metrics": {"sent_attempts": 3, "confirmed": 2, "errors": 1,
                                                                       "start_time": "2024-01-01T09:00:00"}}, indent=4)


def test_audit_files_on_disk(spark, scratch):
    good, bad, missing = f"{scratch}/good.json", f"{scratch}/bad.json", f"{scratch}/missing.json"
    empty = f"{scratch}/empty.json"
    with open(good, "w") as f:
        f.write(GOOD)
    with open(bad, "w") as f:
        f.write(GOOD[:40])
    open(empty, "w").close()
    got = {r.path: (r.audit_state, r.confirmed) for r in read_audit_files(spark, [good, bad, missing, empty]).collect()}
    assert got == {good: ("OK", 2), bad: ("READ_ERROR", 0), missing: ("NOT_STARTED", 0), empty: ("READ_ERROR", 0)}


def snapshots(spark, rows):
    return spark.createDataFrame(
        rows, "snapshot_id bigint, producer_id bigint, run_id bigint, path string, written_at timestamp, body string"
    )


def test_report_states_for_missing_and_empty_lake(spark, scratch):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    snaps = snapshots(spark, [(1, 1, 1, "p1", t, GOOD)])
    r = health_report_frame(spark, snaps, f"{scratch}/no_lake").first()
    assert (r.confirmed, r.stored, r.status, r.lake_state, r.audit_state, r.audit_time) == (
        2, 0, "LAG", "MISSING", "OK", "10:00:00"
    )
    empty = f"{scratch}/empty_lake"
    spark.createDataFrame([], "ticket_id string").write.parquet(empty)
    r = health_report_frame(spark, snapshots(spark, []), empty).first()
    assert (r.confirmed, r.stored, r.status, r.lake_state, r.audit_state, r.audit_time) == (
        0, 0, "WAITING", "AVAILABLE", "NOT_STARTED", None
    )


def test_file_report_over_audit_files(spark, scratch):
    from streamledger.plans.health import file_health_report

    good, missing = f"{scratch}/p1.json", f"{scratch}/p2.json"
    with open(good, "w") as f:
        f.write(GOOD)
    lake = f"{scratch}/lake"
    spark.createDataFrame([("t1",), ("t2",)], "ticket_id string").write.parquet(lake)
    r = file_health_report(spark, [good], lake).first()
    assert (r.confirmed, r.stored, r.diff, r.status, r.audit_state, r.lake_state, r.audit_time) == (
        2, 2, 0, "IN_SYNC", "OK", "AVAILABLE", "10:00:00"
    )
    r = file_health_report(spark, [missing], lake).first()
    assert (r.confirmed, r.stored, r.status, r.audit_state, r.audit_time) == (0, 2, "SINK_AHEAD", "NOT_STARTED", None)
    with open(missing, "w") as f:
        f.write(GOOD[:30])
    r = file_health_report(spark, [good, missing], lake).first()
    assert (r.confirmed, r.audit_state, r.audit_time) == (2, "READ_ERROR", "10:00:00")


def test_keyed_reconcile_reaches_every_status(spark):
    from streamledger.operators.reconcile import count_stored, reconcile

    # made-up per-type confirmations and lake rows: one key per status, a NULL key on both
    # sides, and keys present on one side only
    confirmed = spark.createDataFrame(
        [("IN", 5), ("LAG", 10), ("AHEAD", 10), ("GHOST", 0), (None, 3), ("ONLY_SENT", 2)], "k string, confirmed long"
    )
    lake_rows = [("IN",)] * 5 + [("LAG",)] * 4 + [("AHEAD",)] * 30 + [("GHOST",)] * 21 + [(None,)] * 3 + [("ONLY_STORED",)] * 20
    lake = spark.createDataFrame(lake_rows, "k string")
    waiting = spark.createDataFrame([("WAIT", 0)], "k string, confirmed long")
    got = {
        r.k: (r.confirmed, r.stored, r.diff, r.status)
        for r in reconcile(confirmed.unionByName(waiting), count_stored(lake, ["k"]), ["k"]).collect()
    }
    assert got == {
        "IN": (5, 5, 0, "IN_SYNC"),
        "LAG": (10, 4, 6, "LAG"),
        "AHEAD": (10, 30, -20, "SINK_AHEAD"),
        "GHOST": (0, 21, -21, "GHOST_DATA"),
        None: (3, 3, 0, "IN_SYNC"),
        "ONLY_SENT": (2, 0, 2, "LAG"),
        "ONLY_STORED": (0, 20, -20, "SINK_AHEAD"),
        "WAIT": (0, 0, 0, "WAITING"),
    }


def test_report_on_a_damaged_lake_is_a_state(spark, scratch):
    import os

    lake = f"{scratch}/lake"
    os.makedirs(lake)
    # made-up damaged data file: random bytes under a Parquet name
    with open(f"{lake}/part-00000.parquet", "wb") as f:
        f.write(os.urandom(512))
    r = health_report_frame(spark, snapshots(spark, []), lake).first()
    assert (r.stored, r.lake_state, r.status) == (0, "UNREADABLE", "WAITING")


def test_global_reconcile_without_keys(spark):
    from streamledger.operators.reconcile import count_stored, reconcile

    confirmed = spark.createDataFrame([(7,), (5,)], "confirmed long")
    lake = spark.createDataFrame([("a",)] * 40, "ticket_id string")
    r = reconcile(confirmed, count_stored(lake), []).first()
    assert (r.confirmed, r.stored, r.diff, r.status) == (12, 40, -28, "GHOST_DATA")
    plan = reconcile(confirmed, count_stored(lake), [])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
