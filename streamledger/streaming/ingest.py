"""Streaming ingestion: topic records to a checkpointed Parquet lake, exactly once per record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.tickets import TOPIC
from streamledger.operators.enrich import ticket_etl
from streamledger.sources import fs
from streamledger.sources.lake import current_lake, guard_new_checkpoint, read_lake
from streamledger.sources.tables import stream_table
from streamledger.streaming.runner import DRAIN, await_drained, with_trigger


def lake_checkpoint(job_root: str) -> tuple[str, str]:
    """Lake folder and the checkpoint folder kept beside it."""
    return f"{job_root}/lake", f"{job_root}/checkpoints/lake"


def start_ingest(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    topic: str = TOPIC,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append enriched tickets of a streaming topic to the lake.

    The file sink commits each micro-batch to the lake's `_spark_metadata` log and the
    checkpoint records the source offsets, so a stop and restart with the same checkpoint
    neither loses nor repeats a record. A new checkpoint over a lake with data is refused, and
    so is the checkpoint of another lake. After a recovery of the lake its new checkpoint goes on.
    The default trigger runs micro-batches back to back.
    """
    lake = current_lake(messages.sparkSession, lake)
    guard_new_checkpoint(messages.sparkSession, lake, checkpoint)
    w = (
        ticket_etl(messages, topic)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        w = w.queryName(query_name)
    return with_trigger(w, trigger).start()


def topic_kafka_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest one topic out of all that a broker holds; return the lake as stored.

    `broker_messages` stands for the broker. Against a live one, the `ingest` command runs the
    same ingestion over `read_topic`, which bounds micro-batches and splits partitions.
    """
    lake, ck = lake_checkpoint(fs.job_dir(spark, "topic_kafka_ingest"))
    await_drained(start_ingest(stream_table(spark, tables, "broker_messages"), lake, ck, trigger=DRAIN))
    return read_lake(spark, lake)[0]


def drop_repeated_records(messages: DataFrame) -> DataFrame:
    """Keep one record per distinct (key, value) bytes, NULL equal to NULL, over the whole
    stream; records with a NULL or empty value are all kept.

    The checkpointed state store keeps 32 bytes for each pair seen, the SHA-256 of the pair,
    whatever the payload's size. Records without a value pass by the state.
    """
    empty = F.col("value").isNull() | (F.length("value") == 0)
    # the key's length in front keeps (ab, c) and (a, bc) apart
    key_part = F.coalesce(F.concat(F.encode(F.concat(F.length("key").cast("string"), F.lit(":")), "UTF-8"), F.col("key")), F.encode(F.lit("-"), "UTF-8"))
    pair = F.unhex(F.sha2(F.concat(key_part, F.col("value")), 256))
    valued = messages.where(~empty).withColumn("_pair", pair).dropDuplicates(["_pair"]).drop("_pair")
    return valued.unionByName(messages.where(empty))


def start_ingest_dedup(
    messages: DataFrame,
    lake: str,
    checkpoint: str,
    topic: str = TOPIC,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Streaming ingestion that stores a retried copy of a record only once."""
    topical = messages.where(F.col("topic") == F.lit(topic))
    return start_ingest(drop_repeated_records(topical), lake, checkpoint, topic, trigger)


def ticket_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream every topic record into a new checkpointed lake; return the lake as stored."""
    lake, ck = lake_checkpoint(fs.job_dir(spark, "ticket_stream_ingest"))
    await_drained(start_ingest(stream_table(spark, tables, "ticket_messages"), lake, ck, trigger=DRAIN))
    return read_lake(spark, lake)[0]


def ticket_stream_ingest_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic into a new lake, dropping retried copies; return the lake as stored."""
    lake, ck = lake_checkpoint(fs.job_dir(spark, "ticket_stream_ingest_dedup"))
    await_drained(start_ingest_dedup(stream_table(spark, tables, "ticket_messages"), lake, ck, trigger=DRAIN))
    return read_lake(spark, lake)[0]
