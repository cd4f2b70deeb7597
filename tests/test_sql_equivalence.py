"""Each job that has an equivalent SQL statement returns exactly the rows DuckDB computes from it."""

import pytest

from frames import duckdb_rows, spark_rows
from streamledger.plans import delivery, health, lag, lake, topic

CASES = [
    (delivery.delivery_counters, delivery.DELIVERY_COUNTERS_SQL),
    (delivery.delivery_counters_by_type, delivery.DELIVERY_COUNTERS_BY_TYPE_SQL),
    (delivery.delivery_errors_by_reason, delivery.DELIVERY_ERRORS_BY_REASON_SQL),
    (delivery.producer_audit_write, delivery.PRODUCER_AUDIT_WRITE_SQL),
    (delivery.run_exit_summary, delivery.RUN_EXIT_SUMMARY_SQL),
    (delivery.hourly_delivery_rates, delivery.HOURLY_DELIVERY_RATES_SQL),
    (health.reconcile_by_type, health.RECONCILE_BY_TYPE_SQL),
    (health.reconcile_by_team, health.RECONCILE_BY_TEAM_SQL),
    (health.reconcile_by_client, health.RECONCILE_BY_CLIENT_SQL),
    (health.lost_tickets, health.LOST_TICKETS_SQL),
    (health.ghost_tickets, health.GHOST_TICKETS_SQL),
    (health.daily_delivery_completeness, health.DAILY_DELIVERY_COMPLETENESS_SQL),
    (lag.ingest_lag_history, lag.INGEST_LAG_HISTORY_SQL),
    (lake.lake_duplicate_tickets, lake.LAKE_DUPLICATE_TICKETS_SQL),
    (lake.lake_counts_by_team_priority, lake.LAKE_COUNTS_BY_TEAM_PRIORITY_SQL),
    (lake.lake_dedup, lake.LAKE_DEDUP_SQL),
    (lake.client_ticket_counts, lake.CLIENT_TICKET_COUNTS_SQL),
    (topic.topic_duplicate_records, topic.TOPIC_DUPLICATE_RECORDS_SQL),
    (topic.partition_offset_summary, topic.PARTITION_OFFSET_SUMMARY_SQL),
    (topic.offset_gaps, topic.OFFSET_GAPS_SQL),
    (topic.hot_keys_topk, topic.HOT_KEYS_TOPK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_matches_equivalent_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    got = job(spark, tables)
    assert spark_rows(got) == duckdb_rows(sql, tables, got.columns)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_offset_work_split_into_small_ranges(spark, request, folder):
    """Tiny offset ranges force most answers across a range boundary."""
    tables = request.getfixturevalue(folder)
    for job, sql in [(topic.partition_offset_summary, topic.PARTITION_OFFSET_SUMMARY_SQL), (topic.offset_gaps, topic.OFFSET_GAPS_SQL)]:
        got = job(spark, tables, offset_range=7)
        assert spark_rows(got) == duckdb_rows(sql, tables, got.columns)


def test_lag_within_and_between_hours(spark):
    """Moments at the edges of hours, against a count of every event in order."""
    hour = lag.HOUR
    waits = [(0, hour), (1, 1), (hour - 1, hour), (5, 3 * hour + 7), (2 * hour, None), (2 * hour + 1, 2 * hour + 2), (5 * hour - 1, 5 * hour - 1)]
    got = [(r.due, r.arrived, r.waiting, r.lost, r.max_waiting, r.max_wait_seconds) for r in lag.lag_by_hour(spark.createDataFrame(waits, "due long, arrived long")).orderBy("hour").collect()]
    expected = []
    for h in range(5):
        a, b = h * hour, (h + 1) * hour
        waiting = lambda t: sum(d <= t and (e is None or t < e) for d, e in waits)
        moments = [a, b - 1, *(t for w in waits for t in w if t is not None and a <= t < b)]
        longest = max((e - d for d, e in waits if e is not None and a <= e < b), default=None)
        expected.append((
            sum(a <= d < b for d, _ in waits), sum(e is not None and a <= e < b for _, e in waits), waiting(b - 1),
            sum(d < b and e is None for d, e in waits), max(map(waiting, moments)), longest if longest is None else longest / lag.SECOND,
        ))
    assert got == expected
    assert lag.lag_by_hour(spark.createDataFrame([], "due long, arrived long")).collect() == []
