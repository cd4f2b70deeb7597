"""Raw zone: the topic's records archived unchanged into day-partitioned Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.times import utc_day
from streamledger.sources import fs
from streamledger.sources.lake import guard_new_checkpoint
from streamledger.sources.tables import stream_table
from streamledger.sources.topic import ENVELOPE_COLUMNS
from streamledger.streaming.runner import DRAIN, await_drained, with_trigger


def start_raw_archive(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append every record with its seven envelope columns and its UTC day, partitioned by day.

    The file sink's commit log and the checkpoint make it exactly once across restarts;
    readers of `out` see committed files only. A checkpoint and archive that do not belong
    together are refused.
    """
    guard_new_checkpoint(messages.sparkSession, out, checkpoint)
    rows = messages.select(*ENVELOPE_COLUMNS, utc_day("timestamp").alias("day"))
    w = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("day")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(w, trigger).start()


def topic_raw_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the whole topic into a new raw zone; return the archive as stored."""
    root = fs.job_dir(spark, "topic_raw_archive")
    q = start_raw_archive(stream_table(spark, tables, "ticket_messages"), f"{root}/raw", f"{root}/checkpoint", trigger=DRAIN)
    await_drained(q)
    return spark.read.parquet(f"{root}/raw").select(*ENVELOPE_COLUMNS, "day")
