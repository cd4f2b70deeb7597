"""The whole pipeline on one storage folder: publish, audit, ingest, report."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamledger.plans.health import documents_health_report
from streamledger.sources import fs
from streamledger.sources.lake import read_lake
from streamledger.sources.tables import stream_table
from streamledger.sources.topic import stream_topic_files
from streamledger.streaming.counters import start_audit_snapshots
from streamledger.streaming.ingest import start_ingest
from streamledger.streaming.publish import start_publish, stream_publish_log
from streamledger.streaming.runner import DRAIN, await_drained


def drain_with_retries(start: Callable[[], StreamingQuery], tries: int = 10, longest_wait_s: float = 10.0) -> None:
    """Run a draining query until it succeeds, waiting 1, 2, 4, ... seconds between tries. The
    checkpoint makes each try go on where the last one failed. The last failure is raised."""
    for n in range(tries):
        try:
            return await_drained(start())
        except Exception:
            if n == tries - 1:
                raise
            time.sleep(min(2.0**n, longest_wait_s))


def run_chain(outbox: DataFrame, root: str) -> DataFrame:
    """Publish a streamed outbox, write the audit documents from the logged outcomes, ingest the
    topic into a lake, and append a health report of both; returns that report.

    All state lies under `root`: `topic`, `delivery_log`, `audit`, `lake`, `health` and the
    checkpoints. Running it again with the same root goes on after a stop at any point, and
    neither publishes, counts nor stores a row twice.
    """
    spark, ck = outbox.sparkSession, f"{root}/checkpoints"
    topic, log = fs.ensure_dir(spark, f"{root}/topic"), fs.ensure_dir(spark, f"{root}/delivery_log")
    drain_with_retries(lambda: start_publish(outbox, f"{ck}/publish", topic_path=topic, log_path=log, trigger=DRAIN))
    await_drained(start_audit_snapshots(stream_publish_log(spark, log), f"{root}/audit", f"{ck}/audit", trigger=DRAIN))
    await_drained(start_ingest(stream_topic_files(spark, topic), f"{root}/lake", f"{ck}/lake", trigger=DRAIN))
    report = documents_health_report(spark, f"{root}/audit", f"{root}/lake")
    report.write.mode("append").parquet(f"{root}/health")
    return report


def outbox_to_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Take every outbox row through the whole pipeline; return the lake as stored."""
    root = fs.job_dir(spark, "outbox_to_lake")
    run_chain(stream_table(spark, tables, "outbox_tickets"), root)
    return read_lake(spark, f"{root}/lake")[0]
