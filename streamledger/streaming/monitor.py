"""The continuous health monitor.

An idle stream runs no micro-batches, so a monitor driven by the lake would fall silent
exactly when ingestion stalls. The monitor takes its clock from a `rate` source instead:
every trigger interval it recomputes the health report from the tables as they are and
appends it, one folder per tick, so a replayed tick never adds a second report. The rows of
each lake file are counted once and kept in `_lake_counts` beside the reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.health import AUDIT_BATCH_SIZE
from streamledger.plans.health import (
    REPORT_COLUMNS,
    audit_writes,
    documents_health_report,
    file_health_report,
    health_report_frame,
)
from streamledger.sources import fs
from streamledger.sources.tables import table_path
from streamledger.streaming.lake_counts import LakeCounter
from streamledger.streaming.runner import Packer, read_complete, wait_for_folders

MONITOR_INTERVAL = "5 seconds"


def start_report_ticks(
    spark: SparkSession,
    report: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    interval: str = MONITOR_INTERVAL,
) -> StreamingQuery:
    """Build `report()` afresh at every tick of a clock of its own and append it to
    `out/tick=N`; a replayed tick that already wrote its report adds no second row."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    packer = Packer(out, "tick=")

    def tick(_: DataFrame, batch_id: int) -> None:
        packer.write(report(), batch_id)

    return (
        clock.writeStream.foreachBatch(tick)
        .trigger(processingTime=interval)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_monitor(
    spark: SparkSession,
    audit_source: Callable[[], DataFrame],
    lake_path: str,
    out: str,
    checkpoint: str,
    interval: str = MONITOR_INTERVAL,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
) -> StreamingQuery:
    """Health reports over a table of audit writes (`audit_source()` re-read each tick)."""
    count = LakeCounter(f"{out}/_lake_counts")
    return start_report_ticks(
        spark, lambda: health_report_frame(spark, audit_source(), lake_path, audit_batch_size, count), out, checkpoint, interval
    )


def start_file_monitor(
    spark: SparkSession,
    audit_paths: list[str],
    lake_path: str,
    out: str,
    checkpoint: str,
    interval: str = MONITOR_INTERVAL,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
) -> StreamingQuery:
    """Health reports over audit files that producers overwrite in place."""
    count = LakeCounter(f"{out}/_lake_counts")
    return start_report_ticks(
        spark, lambda: file_health_report(spark, audit_paths, lake_path, audit_batch_size, count), out, checkpoint, interval
    )


def start_documents_monitor(
    spark: SparkSession,
    audit_root: str,
    lake_path: str,
    out: str,
    checkpoint: str,
    interval: str = MONITOR_INTERVAL,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
) -> StreamingQuery:
    """Health reports over the audit documents that the publisher writes under `audit_root`."""
    count = LakeCounter(f"{out}/_lake_counts")
    return start_report_ticks(
        spark, lambda: documents_health_report(spark, audit_root, lake_path, audit_batch_size, count), out, checkpoint, interval
    )


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """All appended reports with their tick number (completed ticks only)."""
    df = read_complete(spark, out, "tick=")
    if df is None:
        raise FileNotFoundError(f"no completed report under {out}")
    return df.select("tick", *REPORT_COLUMNS)


def latest_report(spark: SparkSession, out: str) -> DataFrame:
    """The last appended report."""
    return read_reports(spark, out).orderBy(F.desc("tick")).limit(1).select(*REPORT_COLUMNS)


def lake_health_monitor(spark: SparkSession, tables: str, ticks: int = 2, timeout_s: float = 600.0) -> DataFrame:
    """Run the monitor over a tables folder for `ticks` ticks; return the last report."""
    root = fs.job_dir(spark, "lake_health_monitor")
    q = start_monitor(
        spark,
        lambda: audit_writes(spark, tables),
        table_path(tables, "lake_tickets"),
        f"{root}/reports",
        f"{root}/checkpoint",
    )
    try:
        wait_for_folders(spark, f"{root}/reports", "tick=", ticks, timeout_s)
    finally:
        q.stop()
    return latest_report(spark, f"{root}/reports")
