"""Health of many small sites, each with its own audit file and Parquet lake, from their files' bytes."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from streamledger.functions.health import AUDIT_BATCH_SIZE, health_status
from streamledger.operators.audit import NOT_STARTED, OK, with_audit_fields
from streamledger.sources.lake import AVAILABLE, MISSING, UNREADABLE
from streamledger.sources.tables import read_table

AUDIT_FILE = "audit_producer.json"
LAKE_FOLDER = "tickets_parquet/"


def readable_rows(content: bytes) -> int | None:
    """The rows of a Parquet file, or None if any part of it can't be read. All columns are
    decoded and their checksums verified, as damage may lie inside an intact frame."""
    try:
        file = pq.ParquetFile(io.BytesIO(content), page_checksum_verification=True)
        rows = sum(batch.num_rows for batch in file.iter_batches(batch_size=8192))
        return rows if rows == file.metadata.num_rows else None
    except (pa.ArrowException, OSError):
        return None


@F.pandas_udf(LongType())
def _file_rows(contents: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in contents:
        yield pd.Series([None if c is None else readable_rows(c) for c in batch], dtype="Int64")


def site_health(files: DataFrame, audit_batch_size: int = AUDIT_BATCH_SIZE) -> DataFrame:
    """One health report per site from the table of its files (site_id, path, content).

    A damaged lake file makes that site's lake UNREADABLE with 0 stored rows, never a part of
    its count, and leaves other sites alone. Files are checked where they lie; only their row
    counts are shuffled, so a site with many files is no heavier than many sites.
    """
    name = F.substring_index("path", "/", -1)
    in_lake = F.startswith("path", F.lit(LAKE_FOLDER))
    checked = files.select(
        "site_id",
        (F.col("path") == AUDIT_FILE).alias("is_audit"),
        in_lake.alias("in_lake"),
        (in_lake & ~name.rlike("^[_.]")).alias("is_data"),
        "content",
    )
    checked = checked.withColumn("rows", _file_rows(F.when(F.col("is_data"), F.col("content"))))
    checked = with_audit_fields(checked.withColumn("body", F.when(F.col("is_audit"), F.col("content").cast("string"))))
    audit = F.when(F.col("is_audit"), F.struct("audit_state", "confirmed", "audit_time"))
    sites = checked.groupBy("site_id").agg(
        F.max(audit).alias("_audit"),
        F.count_if("in_lake").alias("_lake_files"),
        F.count_if(F.col("is_data") & F.col("rows").isNull()).alias("_damaged"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("_rows"),
    )
    state = F.when(F.col("_lake_files") == 0, MISSING).when(F.col("_damaged") > 0, UNREADABLE).otherwise(AVAILABLE)
    out = sites.select(
        "site_id",
        F.coalesce("_audit.confirmed", F.lit(0)).alias("confirmed"),
        F.when(F.col("_damaged") == 0, F.col("_rows")).otherwise(0).alias("stored"),
        F.coalesce("_audit.audit_state", F.lit(NOT_STARTED)).alias("audit_state"),
        state.alias("lake_state"),
        F.when(F.col("_audit.audit_state") == OK, F.col("_audit.audit_time")).alias("audit_time"),
    )
    return out.select(
        "site_id",
        "confirmed",
        "stored",
        (F.col("confirmed") - F.col("stored")).alias("diff"),
        health_status("confirmed", "stored", audit_batch_size).alias("status"),
        "audit_state",
        "lake_state",
        "audit_time",
        F.current_timestamp().alias("checked_at"),
    )


def lake_state_unreadable(spark: SparkSession, tables: str) -> DataFrame:
    """Health report per site; a lake with a damaged file is reported as unreadable."""
    return site_health(read_table(spark, tables, "site_files"))
