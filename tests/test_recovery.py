"""What must survive trouble: failed publishes, missing files, odd documents, clock changes."""

import os

import pytest
from pyspark.sql import functions as F

from streamledger.functions.times import iso_local_as_utc, utc_iso, utc_iso_to_instant
from streamledger.plans.health import lake_health_report
from streamledger.sources.tables import read_table, stream_table
from streamledger.streaming.publish import publish_batch, read_published, start_publish
from streamledger.streaming.runner import DRAIN


def test_failed_publish_is_repeated_until_it_succeeds(spark, small, scratch):
    topic, log = f"{scratch}/topic", f"{scratch}/log"
    with open(topic, "w") as f:  # a file where the topic's folder should be: storage that refuses writes
        f.write("in the way")
    start = lambda: start_publish(stream_table(spark, small, "outbox_tickets"), f"{scratch}/checkpoint", topic_path=topic, log_path=log, trigger=DRAIN)
    with pytest.raises(Exception, match="FAILED|failed|topic"):
        start().awaitTermination()
    os.unlink(topic)
    start().awaitTermination()

    outbox = read_table(spark, small, "outbox_tickets").count()
    assert read_published(spark, topic).count() == outbox
    attempts = spark.read.parquet(log)
    assert {r.status: r["count"] for r in attempts.groupBy("status").count().collect()} == {"error": outbox, "confirmed": outbox}
    ids = attempts.agg(F.min("attempt_id"), F.max("attempt_id"), F.count_distinct("attempt_id")).first()
    assert tuple(ids) == (0, 2 * outbox - 1, 2 * outbox)
    # the next batch goes on behind them
    publish_batch(read_table(spark, small, "outbox_tickets"), 1, topic, log_path=log)
    assert spark.read.parquet(log).agg(F.max("attempt_id")).first()[0] == 3 * outbox - 1


def test_report_before_any_audit_write(spark, small, scratch):
    os.symlink(f"{small}/lake_tickets.parquet", f"{scratch}/lake_tickets.parquet")
    report = lake_health_report(spark, scratch).first()
    assert (report.audit_state, report.confirmed, report.lake_state) == ("NOT_STARTED", 0, "AVAILABLE")


@pytest.mark.parametrize("zone", ["America/New_York", "UTC", "Europe/Paris"])
def test_times_inside_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2024-03-10T02:30:00.000000", "2024-11-03T01:30:00.123456", "2024-03-31T02:30:00.000001", "2024-10-27T02:30:00.999999", "1969-12-31T23:59:59.500000"]
        df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
        got = df.select("t", utc_iso(iso_local_as_utc("t")).alias("a"), utc_iso(utc_iso_to_instant("t")).alias("b"), F.unix_micros(iso_local_as_utc("t")).alias("us")).collect()
        assert all(r.a == r.t and r.b == r.t for r in got)
        assert got[0].us == 1710037800_000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_backfill_completes_a_streamed_lake(spark, small, scratch):
    from streamledger.plans.ingest import backfill_lake
    from streamledger.sources.lake import count_lake, read_lake
    from streamledger.streaming.ingest import start_ingest

    messages = read_table(spark, small, "ticket_messages")
    messages.where("offset % 3 = 0").write.parquet(f"{scratch}/tables/ticket_messages.parquet")
    lake = f"{scratch}/lake"
    start_ingest(stream_table(spark, f"{scratch}/tables", "ticket_messages"), lake, f"{scratch}/checkpoint", trigger=DRAIN).awaitTermination()
    before = count_lake(spark, lake)[0]
    backfill_lake(spark, messages, lake)
    after = count_lake(spark, lake)[0]
    assert after > before > 0
    backfill_lake(spark, messages, lake)
    assert count_lake(spark, lake) == (after, "AVAILABLE")
    tickets = messages.select(F.get_json_object(F.col("value").cast("string"), "$.ticket_id").alias("ticket_id")).dropna()
    assert tickets.join(read_lake(spark, lake)[0], "ticket_id", "left_anti").where("length(ticket_id) = 36").isEmpty()


def test_sigterm_stops_a_running_command(spark, small, scratch):
    import signal
    import threading

    from streamledger.__main__ import _await

    query = start_publish(stream_table(spark, small, "outbox_tickets"), f"{scratch}/checkpoint", topic_path=f"{scratch}/topic")
    query.processAllAvailable()
    timer = threading.Timer(1, os.kill, (os.getpid(), signal.SIGTERM))
    timer.start()
    _await(query)
    assert not query.isActive and query.exception() is None
    published = read_published(spark, f"{scratch}/topic").count()
    start_publish(stream_table(spark, small, "outbox_tickets"), f"{scratch}/checkpoint", topic_path=f"{scratch}/topic", trigger=DRAIN).awaitTermination()
    assert read_published(spark, f"{scratch}/topic").count() == published > 0
