"""Order-insensitive comparison of query results from Spark, DuckDB and pandas."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

PROJECT_TABLES = ("ticket_messages", "delivery_log", "audit_snapshots", "lake_tickets", "outbox_tickets")


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame, columns=None) -> list[tuple]:
    cols = list(columns or pdf.columns)
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None) -> list[tuple]:
    # toPandas renders timestamps as naive wall-clock times of the session time zone
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    pdf = df.toPandas()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            s = pdf[c]
            if getattr(s.dt, "tz", None) is None:
                pdf[c] = s.dt.tz_localize(zone, ambiguous="NaT", nonexistent="NaT")
    return rows(pdf, columns)


def duckdb_rows(sql: str, tables_dir: str, columns=None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows(con.execute(sql).df(), columns)
