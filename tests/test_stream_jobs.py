"""Each streaming job, run to completion, returns what the equivalent batch computation gives."""

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from streamledger.functions.tickets import LAKE_COLUMNS
from streamledger.functions.times import utc_day
from streamledger.operators.enrich import ticket_etl
from streamledger.plans.delivery import producer_totals
from streamledger.sources.topic import ENVELOPE_COLUMNS
from streamledger.streaming import archive, counters, ingest, publish

FOLDERS = ["small", "odd"]
CONTENT = [c for c in LAKE_COLUMNS if c != "last_processed_at"]


def messages(spark, tables):
    return spark.read.parquet(f"{tables}/ticket_messages.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_ingest_equals_batch(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = ingest.ticket_stream_ingest(spark, tables)
    assert spark_rows(got.select(*CONTENT)) == spark_rows(ticket_etl(messages(spark, tables)).select(*CONTENT))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_ingest_keeps_one_record_per_pair(spark, request, folder):
    tables = request.getfixturevalue(folder)
    m = messages(spark, tables)
    blank = F.col("value").isNull() | (F.length("value") == 0)
    once = m.where(~blank).dropDuplicates(["key", "value"]).unionByName(m.where(blank))
    got = ingest.ticket_stream_ingest_dedup(spark, tables)
    assert spark_rows(got.select(*CONTENT)) == spark_rows(ticket_etl(once).select(*CONTENT))


@pytest.mark.parametrize("folder", FOLDERS)
def test_counter_streams_equal_batch_totals(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = spark_rows(producer_totals(spark.read.parquet(f"{tables}/delivery_log.parquet")))
    assert spark_rows(counters.delivery_counters_stream(spark, tables)) == want
    assert spark_rows(counters.audit_snapshot_stream(spark, tables)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_counts_and_archive_streams(spark, request, folder):
    tables = request.getfixturevalue(folder)
    m = messages(spark, tables)
    want = ticket_etl(m).groupBy("support_team").agg(F.count(F.lit(1)).alias("records"))
    assert spark_rows(counters.team_counts_stream(spark, tables)) == spark_rows(want)
    raw = archive.topic_raw_archive(spark, tables)
    assert spark_rows(raw) == spark_rows(m.select(*ENVELOPE_COLUMNS, utc_day("timestamp").alias("day")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_stream_equals_batch_publish(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert spark_rows(publish.ticket_publish_stream(spark, tables)) == spark_rows(publish.ticket_publish(spark, tables))
