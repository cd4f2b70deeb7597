"""The central lake over several loads. The sites' files are made up for the test."""

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq

from streamledger.plans.central import central_lake_load, complete_loads, failed_files, load_sites, read_central_lake
from streamledger.plans.sites import readable_rows
from streamledger.sources.tables import read_table

AT = dt.datetime(2026, 3, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)


def lake_file(*ids, int96=True):
    out = io.BytesIO()
    table = pa.table({
        "ticket_id": pa.array(ids, pa.string()), "client_id": pa.array([7] * len(ids), pa.int32()),
        "last_processed_at": pa.array([AT] * len(ids), pa.timestamp("us", "UTC")), "extra": pa.array(["x" * 200] * len(ids)),
    })
    pq.write_table(table, out, use_deprecated_int96_timestamps=int96, write_page_checksum=True)
    return out.getvalue()


def test_loads_only_what_changed(spark, scratch):
    lake = f"{scratch}/central"
    part = lambda n: f"tickets_parquet/part-{n}.parquet"

    def load(*files):
        load_sites(spark.createDataFrame(files, "site_id bigint, path string, content binary"), lake)
        rows = sorted((r.site_id, r.path[-9], r.ticket_id or "") for r in read_central_lake(spark, lake).collect())
        return rows, sorted((r.site_id, r.path[-9]) for r in failed_files(spark, lake).collect()), len(complete_loads(spark, lake))

    good = lake_file("a", "a", None)
    first = [
        (1, part(0), good), (1, part(1), good[:-30]), (1, "tickets_parquet/_part-2.parquet", good), (1, "tickets_parquet/.part-3.parquet", good),
        (2, part(0), lake_file("b", int96=False)), (2, part(1), b""), (2, part(2), lake_file()), (2, "audit_producer.json", b"{}"), (2, "checkpoints/metadata", good),
    ]
    rows = [(1, "0", ""), (1, "0", "a"), (1, "0", "a"), (2, "0", "b")]
    assert load(*first) == (rows, [(1, "1"), (2, "1")], 1)
    assert load(*first) == (rows, [(1, "1"), (2, "1")], 1)
    assert {r.last_processed_at.astimezone(dt.timezone.utc) for r in read_central_lake(spark, lake).collect()} == {AT}

    # one file overwritten, one mended, one damaged since, one new
    second = [(1, part(0), lake_file("c")), (1, part(1), lake_file("d")), (2, part(0), b"PAR1"), (3, part(0), lake_file("e"))]
    assert load(*second) == ([(1, "0", "c"), (1, "1", "d"), (3, "0", "e")], [(2, "0"), (2, "1")], 2)

    # a load that broke off counts for nothing, and the next one takes its files
    (load_folder := spark._jvm.java.io.File(f"{lake}/load=000000003")).mkdirs()
    assert load_folder.exists() and load((3, part(0), lake_file("f")))[0][-1] == (3, "0", "f")


def test_no_files(spark, scratch):
    load_sites(spark.createDataFrame([], "site_id bigint, path string, content binary"), f"{scratch}/none")
    assert read_central_lake(spark, f"{scratch}/none").collect() == [] == failed_files(spark, f"{scratch}/none").collect()


def test_every_readable_row_of_all_sites(spark, odd, small):
    for tables in (odd, small):
        files = [f for f in read_table(spark, tables, "site_files").collect() if f.path.startswith("tickets_parquet/") and f.path[16] not in "_."]
        expected = {(f.site_id, f.path): n for f in files if (n := readable_rows(bytes(f.content)))}
        got = central_lake_load(spark, tables)
        assert {(r.site_id, r.path): r["count"] for r in got.groupBy("site_id", "path").count().collect()} == expected
