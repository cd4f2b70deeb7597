"""One central lake for many sites, loaded from their files and kept up to date by later loads.

Each load is a folder `load=<number>` that Spark writes in one job: the files it took in under
`kind=file`, and their rows under `kind=ticket`. A load that breaks off has no `_SUCCESS`
marker and counts for nothing. Nothing is rewritten: of a file that was loaded again, only the
rows of its latest load belong to the lake.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.plans.sites import LAKE_FOLDER
from streamledger.sources import fs
from streamledger.sources.lake import LAKE_SCHEMA
from streamledger.sources.tables import read_table

FILE_KEYS = ["site_id", "path"]
TICKET_COLUMNS = pa.schema(
    [(f.name, {"integer": pa.int32(), "timestamp": pa.timestamp("us", "UTC")}.get(f.dataType.typeName(), pa.string())) for f in LAKE_SCHEMA]
)
LOAD_SCHEMA = f"site_id bigint, path string, digest string, readable boolean, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LAKE_SCHEMA)}, kind string"


def is_lake_file(path: str = "path") -> Column:
    """True for a finished file directly in a site's lake folder."""
    return F.col(path).rlike(f"^{LAKE_FOLDER}[^_./][^/]*\\z")


def ticket_batches(content: bytes) -> Iterator[pa.RecordBatch]:
    """The rows of a lake file, part by part. Raises an error if any part can't be read, a
    column outside the ticket's included."""
    file = pq.ParquetFile(io.BytesIO(content), page_checksum_verification=True, coerce_int96_timestamp_unit="us")
    rows = 0
    for batch in file.iter_batches(batch_size=8192):
        rows += batch.num_rows
        columns = [
            batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in TICKET_COLUMNS
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=TICKET_COLUMNS)
    if rows != file.metadata.num_rows:
        raise pa.ArrowInvalid(f"{rows} rows instead of {file.metadata.num_rows}")


def _readable(content: bytes) -> bool:
    try:
        for _ in ticket_batches(content):
            pass
    except (pa.ArrowException, OSError):
        return False
    return True


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file a row that says whether it could be read, then the rows in it. A file is
    read to its end before its first row is given away, so a damaged one gives none."""

    def labelled(file: dict, tickets: pa.RecordBatch, readable: bool | None, kind: str) -> pa.RecordBatch:
        n = tickets.num_rows
        own = [pa.array([file["site_id"]] * n, pa.int64()), *(pa.array([file[c]] * n, pa.string()) for c in ("path", "digest")), pa.array([readable] * n, pa.bool_())]
        return pa.RecordBatch.from_arrays(
            [*own, *tickets.columns, pa.array([kind] * n, pa.string())], ["site_id", "path", "digest", "readable", *TICKET_COLUMNS.names, "kind"]
        )

    no_ticket = pa.RecordBatch.from_arrays([pa.nulls(1, f.type) for f in TICKET_COLUMNS], schema=TICKET_COLUMNS)
    for batch in batches:
        for i in range(batch.num_rows):
            file = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            readable = _readable(file["content"])
            yield labelled(file, no_ticket, readable, "file")
            if readable:
                for tickets in ticket_batches(file["content"]):
                    yield labelled(file, tickets, None, "ticket")


def complete_loads(spark: SparkSession, lake: str) -> list[str]:
    """The folders of all finished loads, oldest first."""
    return [f"{lake}/{n}" for n in sorted(fs.visible_names(spark, lake)) if "_SUCCESS" in fs.list_names(spark, f"{lake}/{n}")]


def _loaded(spark: SparkSession, lake: str, kind: str) -> DataFrame:
    folders = complete_loads(spark, lake)
    if not folders:
        return spark.createDataFrame([], f"{LOAD_SCHEMA}, load int")
    return spark.read.schema(f"{LOAD_SCHEMA}, load int").option("basePath", lake).parquet(*folders).where(F.col("kind") == kind)


def loaded_files(spark: SparkSession, lake: str) -> DataFrame:
    """The latest load of each file: `site_id`, `path`, `load`, `digest`, `readable`."""
    latest = _loaded(spark, lake, "file").groupBy(*FILE_KEYS).agg(F.max(F.struct("load", "digest", "readable")).alias("_f"))
    return latest.select(*FILE_KEYS, "_f.*")


def load_sites(files: DataFrame, lake: str) -> None:
    """Add the lake files among `files` (site_id, path, content) that are new or have other
    bytes than at their last load. Without any, nothing is written.

    Files are told apart by site and path, as on storage, so each pair comes once. Files that
    are gone from `files` keep their rows. One load may run at a time."""
    spark = files.sparkSession
    found = files.where(is_lake_file()).select(*FILE_KEYS, F.sha2("content", 256).alias("digest"), "content")
    folders = complete_loads(spark, lake)
    if folders:
        found = found.join(loaded_files(spark, lake).select(*FILE_KEYS, "digest"), [*FILE_KEYS, "digest"], "left_anti")
        if found.isEmpty():
            return
    numbers = [int(n.partition("=")[2]) for n in fs.visible_names(spark, lake)]  # those of broken loads stay unused
    found.mapInArrow(_contents, LOAD_SCHEMA).write.partitionBy("kind").parquet(f"{lake}/load={max(numbers, default=0) + 1:09d}")


def read_central_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Every row of every file that could be read in full at its latest load, with its site
    and path. If a file was overwritten by a damaged one, its earlier rows are gone too."""
    latest = loaded_files(spark, lake).where("readable").select(*FILE_KEYS, "load")
    return _loaded(spark, lake, "ticket").join(latest, [*FILE_KEYS, "load"]).select(*FILE_KEYS, *LAKE_SCHEMA.names)


def failed_files(spark: SparkSession, lake: str) -> DataFrame:
    """The files set aside as damaged at their latest load."""
    return loaded_files(spark, lake).where("NOT readable").select(*FILE_KEYS)


def central_lake_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lake files of all sites into a new central lake, and write the list of failed
    files beside it."""
    out = fs.job_dir(spark, "central_lake_load")
    load_sites(read_table(spark, tables, "site_files"), f"{out}/lake")
    failed_files(spark, f"{out}/lake").write.parquet(f"{out}/failed_files")
    return read_central_lake(spark, f"{out}/lake")
