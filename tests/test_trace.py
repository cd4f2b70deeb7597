"""Ticket traces, content checks and the client overview against recomputations in Python."""

from collections import Counter

import duckdb
import pandas as pd
import pytest

from frames import rows, spark_rows
from streamledger.operators.enrich import ticket_etl
from streamledger.plans import trace
from streamledger.sources.tables import read_table


def _pandas(df):
    return df.toPandas()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ticket_trace(spark, request, folder):
    tables = request.getfixturevalue(folder)
    log = _pandas(read_table(spark, tables, "delivery_log")).drop_duplicates("attempt_id")
    records = Counter(r.ticket_id for r in ticket_etl(read_table(spark, tables, "ticket_messages")).select("ticket_id").collect())
    lake = _pandas(read_table(spark, tables, "lake_tickets").select("ticket_id", "last_processed_at"))
    sent, confirmed = log.groupby("ticket_id"), log[log.status == "confirmed"].groupby("ticket_id")
    stored = lake.dropna(subset="ticket_id").groupby("ticket_id")
    want = pd.concat(
        {
            "attempts": sent.size(), "confirmed": confirmed.size(), "records": pd.Series({k: v for k, v in records.items() if k is not None}),
            "lake_rows": stored.size(), "sent_at": sent.sent_at.min(), "confirmed_at": confirmed.outcome_at.min(),
            "stored_at": stored.last_processed_at.min(),
        },
        axis=1,
    )
    got = _pandas(trace.ticket_trace(spark, tables)).set_index("ticket_id")
    assert got.index.is_unique and set(got.index) == set(want.index)
    want = want.loc[got.index]
    for c in ("attempts", "confirmed", "records", "lake_rows"):
        assert (got[c] == want[c].fillna(0)).all(), c
    for c in ("sent_at", "confirmed_at", "stored_at"):
        assert got[c].equals(want[c].astype(got[c].dtype)), c
    seconds = (got.stored_at - got.sent_at).dt.total_seconds()
    pd.testing.assert_series_equal(got.store_seconds, seconds, check_names=False)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_content_check(spark, request, folder):
    tables = request.getfixturevalue(folder)
    content = lambda df: Counter(tuple(r) for r in df.select(*trace.CONTENT_COLUMNS).collect())
    expected = content(ticket_etl(read_table(spark, tables, "ticket_messages")))
    stored = content(read_table(spark, tables, "lake_tickets"))
    want = {(*k, expected[k], stored[k]) for k in expected.keys() | stored.keys() if expected[k] != stored[k]}
    got = [tuple(r) for r in trace.lake_content_check(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_content_of_a_fresh_lake_has_no_difference(spark, small):
    messages = read_table(spark, small, "ticket_messages")
    assert trace.content_differences(messages, ticket_etl(messages)).count() == 0


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_client_overview(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("customer", "orders", "lake_tickets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cents = "* REPLACE (round(order_value, 2) AS order_value)"  # sums of doubles depend on their order
    want = rows(con.execute(f"SELECT {cents} FROM ({trace.CLIENT_HOT_COLD_VIEW_SQL})").df())
    got = trace.client_hot_cold_view(spark, tables)
    assert spark_rows(got.selectExpr(*[f"round({c}, 2) {c}" if c == "order_value" else c for c in got.columns])) == want
