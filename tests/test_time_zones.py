"""Results of time-dependent jobs do not change with the session time zone."""

import pytest

from frames import spark_rows
from streamledger.plans import delivery, health, ingest, lake

JOBS = [
    ingest.team_daily_volume,
    health.daily_delivery_completeness,
    delivery.hourly_delivery_rates,
    delivery.counter_resume,
    delivery.producer_clock_skew,
    delivery.producer_audit_write,
    lake.ingest_latency_quantiles,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_zone(spark, small, job):
    utc_rows = spark_rows(job(spark, small))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other_rows = spark_rows(job(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other_rows == utc_rows
