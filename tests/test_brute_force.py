"""Jobs without an equivalent SQL statement, checked against straightforward pandas versions.

Topic payloads are parsed by Spark (the parse rules have their own tests in
test_messages.py); everything after the parse is recomputed here row by row.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from frames import rows, spark_rows
from streamledger.operators.enrich import routed_tickets
from streamledger.plans import delivery, health, ingest, lake

FOLDERS = ["small", "odd"]


def load(tables, name):
    return pd.read_parquet(f"{tables}/{name}.parquet")


def utc(s):
    s = pd.to_datetime(s)
    return s.dt.tz_localize("UTC") if s.dt.tz is None else s.dt.tz_convert("UTC")


def attempts(tables, status=None):
    log = load(tables, "delivery_log").drop_duplicates("attempt_id")
    if status:
        log = log[log["status"] == status]
    return log


def parsed_topic(spark, tables, keep):
    t = routed_tickets(spark.read.parquet(f"{tables}/ticket_messages.parquet"), keep=keep)
    pdf = t.toPandas()
    if "timestamp" in pdf:
        pdf["timestamp"] = utc(pdf["timestamp"])
    return pdf


def read_doc(body):
    if body is None:
        return None
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def assess(body):
    d = read_doc(body)
    if d is None:
        return "READ_ERROR", 0, None
    lu = d.get("last_update")
    m = d.get("metrics")
    conf = m.get("confirmed") if isinstance(m, dict) else None
    if isinstance(lu, str) and isinstance(conf, int) and not isinstance(conf, bool):
        return "OK", conf, lu
    return "READ_ERROR", 0, None


def time_of_day(text):
    if text is None:
        return None
    return text.split("T")[1].split(".")[0] if "T" in text else text


def current_state_frame(tables):
    s = load(tables, "audit_snapshots").sort_values(["written_at", "snapshot_id"])
    cur = s.groupby("path").tail(1).copy()
    assessed = cur["body"].map(assess)
    cur["audit_state"] = [j[0] for j in assessed]
    cur["confirmed"] = [j[1] for j in assessed]
    cur["last_update"] = [j[2] for j in assessed]
    cur["audit_time"] = cur["last_update"].map(time_of_day)
    return cur


def status(confirmed, stored):
    d = confirmed - stored
    if d == 0 and confirmed > 0:
        return "IN_SYNC"
    if d > 0:
        return "LAG"
    if d < 0 and -d <= 20:
        return "SINK_AHEAD"
    if d < -20:
        return "GHOST_DATA"
    return "WAITING"


@pytest.mark.parametrize("folder", FOLDERS)
def test_lake_health_report(spark, request, folder):
    tables = request.getfixturevalue(folder)
    cur = current_state_frame(tables)
    confirmed = int(cur["confirmed"].sum())
    stored = len(load(tables, "lake_tickets"))
    ok = cur[cur["audit_state"] == "OK"].sort_values(["written_at", "snapshot_id"])
    audit_time = ok["audit_time"].iloc[-1] if len(ok) else None
    state = "NOT_STARTED" if cur.empty else ("READ_ERROR" if (cur["audit_state"] != "OK").any() else "OK")
    got = health.lake_health_report(spark, tables).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.confirmed, r.stored, r.diff, r.status, r.audit_state, r.lake_state, r.audit_time) == (
        confirmed, stored, confirmed - stored, status(confirmed, stored), state, "AVAILABLE", audit_time
    )
    assert r.checked_at is not None


@pytest.mark.parametrize("folder", FOLDERS)
def test_counter_resume(spark, request, folder):
    tables = request.getfixturevalue(folder)
    log = attempts(tables)
    snaps = load(tables, "audit_snapshots")
    out = []
    for (p, run), g in log.groupby(["producer_id", "run_id"]):
        start = g["sent_at"].min()
        cands = snaps[(snaps["producer_id"] == p) & (snaps["written_at"] < start)].sort_values(["written_at", "snapshot_id"])
        doc = read_doc(cands["body"].iloc[-1]) if len(cands) else None
        m = doc.get("metrics") if doc is not None else None
        m = m if isinstance(m, dict) else {}

        def base(k):
            v = m.get(k)
            return v if isinstance(v, int) and not isinstance(v, bool) else 0

        restored = doc is not None
        start_text = m.get("start_time") if restored else pd.Timestamp(start).tz_convert("UTC").strftime("%Y-%m-%dT%H:%M:%S.%f")
        own = g["status"].value_counts()
        out.append((
            p, run, restored, base("confirmed") if restored else 0,
            (base("sent_attempts") if restored else 0) + len(g),
            (base("confirmed") if restored else 0) + int(own.get("confirmed", 0)),
            (base("errors") if restored else 0) + int(own.get("error", 0)),
            start_text,
        ))
    cols = ["producer_id", "run_id", "restored", "restored_confirmed", "sent_attempts", "confirmed", "errors", "start_time"]
    assert spark_rows(delivery.counter_resume(spark, tables)) == rows(pd.DataFrame(out, columns=cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ack_offset_check(spark, request, folder):
    tables = request.getfixturevalue(folder)
    conf = attempts(tables, "confirmed")
    topic = parsed_topic(spark, tables, ["partition", "offset"]).drop_duplicates(["partition", "offset"])
    by_pos = {(r.partition, r.offset): r.ticket_id for r in topic.itertuples()}
    out = []
    for r in conf.itertuples():
        key = (r.partition, r.offset)
        found = not (pd.isna(r.partition) or pd.isna(r.offset)) and key in by_pos
        out.append((r.attempt_id, None if pd.isna(r.partition) else int(r.partition), None if pd.isna(r.offset) else int(r.offset),
                    found, bool(found and by_pos[key] == r.ticket_id)))
    exp = pd.DataFrame(out, columns=["attempt_id", "partition", "offset", "found", "ticket_match"])
    assert spark_rows(delivery.ack_offset_check(spark, tables)) == rows(exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pending_outcomes(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pend = attempts(tables, "pending").copy()
    topic_ids = set(parsed_topic(spark, tables, [])["ticket_id"].dropna())
    lake_ids = set(load(tables, "lake_tickets")["ticket_id"].dropna())
    pend["in_topic"] = pend["ticket_id"].isin(topic_ids)
    pend["in_lake"] = pend["ticket_id"].isin(lake_ids)
    cols = ["attempt_id", "producer_id", "run_id", "ticket_id", "sent_at", "in_topic", "in_lake"]
    assert spark_rows(delivery.pending_outcomes(spark, tables)) == rows(pend, cols)


ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def iso_utc(s: pd.Series) -> pd.Series:
    ok = s.fillna("").str.fullmatch(ISO)
    return utc(pd.to_datetime(s.where(ok), errors="coerce", format="ISO8601"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_producer_clock_skew(spark, request, folder):
    tables = request.getfixturevalue(folder)
    att = attempts(tables)
    t = parsed_topic(spark, tables, ["partition", "offset"]).dropna(subset=["ticket_id"])
    first = t.sort_values(["partition", "offset"]).drop_duplicates("ticket_id")[["ticket_id", "creation_date"]]
    j = att.merge(first, on="ticket_id")
    j["created"] = iso_utc(j["creation_date"])
    j = j.dropna(subset=["created"])
    j["skew"] = (j["created"] - utc(j["sent_at"])).dt.total_seconds()
    exp = j.groupby("producer_id")["skew"].agg(matched="size", min_s="min", max_s="max", avg_s="mean").reset_index()
    got = spark_rows(delivery.producer_clock_skew(spark, tables))
    want = rows(exp, ["producer_id", "matched", "min_s", "max_s", "avg_s"])
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for g, w in zip(got, want):
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(g[2:], w[2:]))


def check_quantiles(got, values_by_key, names, qs):
    for key, vals in values_by_key.items():
        r = got[key]
        v = np.sort(np.asarray(vals, dtype=float))
        n = len(v)
        for name, q in zip(names, qs):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] - 1e-9 <= r[name] <= v[hi - 1] + 1e-9, (key, name)


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_ack_latency_quantiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    conf = attempts(tables, "confirmed")
    conf = conf.assign(lat=(utc(conf["outcome_at"]) - utc(conf["sent_at"])).dt.total_seconds() * 1000)
    got = {r.producer_id: r.asDict() for r in delivery.ack_latency_quantiles(spark, tables).collect()}
    by = {k: g["lat"].dropna().values for k, g in conf.groupby("producer_id")}
    assert set(got) == set(by)
    for k, g in conf.groupby("producer_id"):
        assert got[k]["attempts"] == len(g)
        assert math.isclose(got[k]["max_ms"], g["lat"].max(), rel_tol=1e-9)
    check_quantiles(got, by, ["p50_ms", "p95_ms", "p99_ms"], [0.5, 0.95, 0.99])


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_ingest_latency_quantiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lk = load(tables, "lake_tickets")
    lk = lk.assign(lat=(utc(lk["last_processed_at"]) - iso_utc(lk["creation_date"])).dt.total_seconds()).dropna(subset=["lat"])
    got = {r.support_team: r.asDict() for r in lake.ingest_latency_quantiles(spark, tables).collect()}
    by = {k: g["lat"].values for k, g in lk.groupby("support_team")}
    assert set(got) == set(by)
    for k, g in lk.groupby("support_team"):
        assert got[k]["rows_used"] == len(g)
        assert math.isclose(got[k]["max_s"], g["lat"].max(), rel_tol=1e-9)
    check_quantiles(got, by, ["p50_s", "p95_s", "p99_s"], [0.5, 0.95, 0.99])


@pytest.mark.parametrize("folder", FOLDERS)
def test_lake_dedup(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lk = load(tables, "lake_tickets").dropna(subset=["ticket_id"])
    order = ["last_processed_at", "creation_date", "request", "type", "priority", "client_id", "support_team"]
    best = {}
    for r in lk.to_dict("records"):
        key = tuple((0, None) if pd.isna(r[c]) else (1, r[c]) for c in order)
        cur = best.get(r["ticket_id"])
        if cur is None or key < cur[0]:
            best[r["ticket_id"]] = (key, r)
    copies = lk.groupby("ticket_id").size()
    exp = pd.DataFrame([dict(v[1], copies=int(copies[k])) for k, v in best.items()])
    got = lake.lake_dedup(spark, tables)
    assert spark_rows(got) == rows(exp, got.columns)
    again = lake.dedup_lake(got.drop("copies"))
    assert spark_rows(again.drop("copies")) == spark_rows(got.drop("copies"))
    assert {r.copies for r in again.select("copies").distinct().collect()} <= {1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_quality_and_quarantine(spark, request, folder):
    tables = request.getfixturevalue(folder)
    t = parsed_topic(spark, tables, ["partition", "offset", "value"])
    fields = ["ticket_id", "client_id", "creation_date", "request", "type", "priority"]
    nulls = t[fields].isna().sum(axis=1)
    tomb = t["value"].map(lambda v: v is None or len(v) == 0)
    t = t.assign(nulls=nulls, tomb=tomb)
    exp = t.groupby("partition").apply(
        lambda g: pd.Series({
            "records": len(g),
            "tombstones": int(g["tomb"].sum()),
            "unparseable": int((~g["tomb"] & (g["nulls"] == 6)).sum()),
            "partial": int((~g["tomb"] & g["nulls"].between(1, 5)).sum()),
            "complete": int((~g["tomb"] & (g["nulls"] == 0)).sum()),
        }),
        include_groups=False,
    ).reset_index()
    got = ingest.payload_quality_by_partition(spark, tables)
    assert spark_rows(got) == rows(exp, got.columns)
    q = t[t["nulls"] == 6].copy()
    q["reason"] = q["value"].map(lambda v: "tombstone" if v is None else ("empty" if len(v) == 0 else "unparseable"))
    assert spark_rows(ingest.payload_quarantine(spark, tables)) == rows(q, ["partition", "offset", "reason", "value"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_backlog_and_backfill(spark, request, folder):
    tables = request.getfixturevalue(folder)
    t = parsed_topic(spark, tables, ["partition", "offset", "timestamp"])
    lake_ids = set(load(tables, "lake_tickets")["ticket_id"].dropna())
    t["pending"] = t["ticket_id"].notna() & ~t["ticket_id"].isin(lake_ids)
    out = []
    for p, g in t.groupby("partition"):
        pend = g[g["pending"]]
        out.append((p, len(pend), pend["timestamp"].min() if len(pend) else None, g["offset"].max()))
    exp = pd.DataFrame(out, columns=["partition", "backlog", "oldest_timestamp", "max_offset"])
    assert spark_rows(ingest.ingest_backlog_by_partition(spark, tables)) == rows(exp)

    missing = t[t["pending"]].sort_values(["partition", "offset"]).drop_duplicates("ticket_id")
    cols = ["ticket_id", "client_id", "creation_date", "request", "type", "priority", "support_team"]
    got = ingest.lake_backfill(spark, tables)
    assert spark_rows(got.select(*cols)) == rows(missing, cols)
    assert got.select("last_processed_at").distinct().count() <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_unrouted_labels_and_team_volume(spark, request, folder):
    import unicodedata

    tables = request.getfixturevalue(folder)
    t = parsed_topic(spark, tables, ["timestamp"])
    known = {"Problème Technique", "Facturation", "Demande Info", "Connexion", "Panne Matérielle"}
    odd_labels = t[~t["type"].isin(known)]
    exp = odd_labels.groupby("type", dropna=False).size().rename("records").reset_index()
    exp["nfc_equal_known"] = exp["type"].map(lambda s: isinstance(s, str) and unicodedata.normalize("NFC", s) in known)
    got = ingest.unrouted_type_labels(spark, tables)
    assert spark_rows(got) == rows(exp, got.columns)

    t["day"] = t["timestamp"].dt.tz_convert("UTC").dt.date
    vol = t.groupby(["day", "support_team"]).size().rename("records").reset_index()
    got = ingest.team_daily_volume(spark, tables)
    assert spark_rows(got) == rows(vol, got.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resumed_totals_equal_one_pass(spark, request, folder):
    """Totals of earlier runs merged with the rows of later runs equal one pass over all."""
    from pyspark.sql import functions as F

    from streamledger.operators.counters import merge_counters

    tables = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{tables}/delivery_log.parquet")
    cut = log.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    earlier = delivery.producer_totals(log.where(F.col("run_id") <= cut))
    merged = merge_counters(earlier, delivery.producer_totals(log.where(F.col("run_id") > cut)), ["producer_id"])
    assert spark_rows(merged) == spark_rows(delivery.producer_totals(log))


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_round_trip(spark, request, folder):
    """Published values parse back to exactly the outbox rows, one record per row."""
    from pyspark.sql import functions as F

    from streamledger.functions.tickets import TICKET_SCHEMA
    from streamledger.streaming.publish import ticket_publish

    tables = request.getfixturevalue(folder)
    out = ticket_publish(spark, tables)
    back = out.select("key", "topic", F.from_json(F.col("value").cast("string"), TICKET_SCHEMA).alias("t")).select("key", "topic", "t.*")
    outbox = load(tables, "outbox_tickets")
    fields = ["ticket_id", "client_id", "creation_date", "request", "type", "priority"]
    assert spark_rows(back.select(*fields)) == rows(outbox, fields)
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"client_tickets"}
    assert back.where("(key IS NULL) <> (client_id IS NULL)").count() == 0
    assert back.where("CAST(key AS STRING) <> CAST(client_id AS STRING)").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_then_nothing_left(spark, request, scratch, folder):
    import shutil

    from streamledger.plans.ingest import backfill_lake, backfill_rows

    tables = request.getfixturevalue(folder)
    lake_dir = f"{scratch}/lake"
    import os

    os.makedirs(lake_dir)
    shutil.copy(f"{tables}/lake_tickets.parquet", f"{lake_dir}/part-original.parquet")
    msgs = spark.read.parquet(f"{tables}/ticket_messages.parquet")
    before = spark.read.parquet(lake_dir).count()
    missing = backfill_rows(msgs, spark.read.parquet(lake_dir)).count()
    backfill_lake(spark, msgs, lake_dir)
    assert spark.read.parquet(lake_dir).count() == before + missing
    assert backfill_rows(msgs, spark.read.parquet(lake_dir)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_counters_without_keys_sum_the_runs(spark, request, folder):
    from pyspark.sql import functions as F

    from streamledger.operators.counters import delivery_counters

    tables = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{tables}/delivery_log.parquet")
    total = delivery_counters(log).first()
    runs = delivery_counters(log, ["producer_id", "run_id"]).agg(
        *[F.sum(c).alias(c) for c in ("sent_attempts", "confirmed", "errors", "pending")],
        F.min("start_time").alias("start_time"), F.max("last_update").alias("last_update"),
    ).first()
    assert total.asDict() == runs.asDict()


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_late_record_delays(spark, request, folder):
    from streamledger.plans.topic import late_record_delays

    tables = request.getfixturevalue(folder)
    m = load(tables, "ticket_messages").sort_values(["partition", "offset"])
    m["timestamp"] = utc(m["timestamp"])
    delays = {}
    for p, g in m.groupby("partition"):
        prev = g["timestamp"].cummax().shift(1)
        late = g["timestamp"] < prev
        delays[p] = ((prev[late] - g["timestamp"][late]).dt.total_seconds()).values
    on_time = {p for p, d in delays.items() if not len(d)}
    delays = {p: d for p, d in delays.items() if len(d)}
    for offset_range in (1 << 20, 5):
        got = {r.partition: r.asDict() for r in late_record_delays(spark, tables, offset_range).collect()}
        assert set(got) == set(delays) | on_time
        for p in on_time:
            row = got.pop(p)
            assert row["late_records"] == 0 and row["max_s"] is None
        for p, d in delays.items():
            assert got[p]["late_records"] == len(d)
            assert math.isclose(got[p]["max_s"], d.max(), rel_tol=1e-9)
        check_quantiles(got, delays, ["p50_s", "p95_s", "p99_s"], [0.5, 0.95, 0.99])
