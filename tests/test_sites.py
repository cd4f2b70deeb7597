"""Health reports of small sites from their files' bytes. The files are made up for the test."""

import io
import json

import pyarrow as pa
import pyarrow.parquet as pq

from streamledger.plans.sites import readable_rows, site_health


def _parquet(n):
    out = io.BytesIO()
    table = pa.table({"ticket_id": [f"t{i}" for i in range(n)], "request": ["text " * 50 + str(i) for i in range(n)]})
    pq.write_table(table, out, write_page_checksum=True)
    return out.getvalue()


def _overwritten(data):
    middle = len(data) // 3
    return data[:middle] + b"\xff" * 40 + data[middle + 40 :]


def _audit(confirmed):
    doc = {"last_update": "2026-03-01T10:00:00.5", "metrics": {"confirmed": confirmed}}
    return json.dumps(doc, indent=4).encode()


def test_readable_rows():
    good = _parquet(500)
    assert readable_rows(good) == 500 and readable_rows(_parquet(0)) == 0
    for bad in (b"", b"plain text", good[:-20], good[: len(good) // 2], _overwritten(good)):
        assert readable_rows(bad) is None


def test_each_site_has_its_own_state(spark):
    part = "tickets_parquet/part-0.parquet"
    files = [
        (1, "audit_producer.json", _audit(30)), (1, part, _parquet(10)), (1, "tickets_parquet/part-1.parquet", _parquet(20)),
        (2, "audit_producer.json", _audit(30)), (2, part, _parquet(30)), (2, "tickets_parquet/part-1.parquet", _overwritten(_parquet(300))),
        (3, "checkpoints/metadata", b"{}"),
        (4, "audit_producer.json", b""), (4, part, _parquet(25)), (4, "tickets_parquet/_part-1.parquet", b"half"),
        (5, "audit_producer.json", _audit(5) + b"}}"), (5, "tickets_parquet/.part-0.crc", b"x"),
    ]
    report = site_health(spark.createDataFrame(files, "site_id bigint, path string, content binary"))
    got = {r.site_id: (r.confirmed, r.stored, r.diff, r.status, r.audit_state, r.lake_state, r.audit_time) for r in report.collect()}
    assert got == {
        1: (30, 30, 0, "IN_SYNC", "OK", "AVAILABLE", "10:00:00"),
        2: (30, 0, 30, "LAG", "OK", "UNREADABLE", "10:00:00"),
        3: (0, 0, 0, "WAITING", "NOT_STARTED", "MISSING", None),
        4: (0, 25, -25, "GHOST_DATA", "READ_ERROR", "AVAILABLE", None),
        5: (0, 0, 0, "WAITING", "READ_ERROR", "AVAILABLE", None),
    }
