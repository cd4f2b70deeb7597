"""Publishing outbox tickets as keyed JSON records, in batches or continuously.

Records go to a Kafka topic when broker addresses are given, else to envelope files that
stand in for the topic. Spark's Kafka sink reports success or failure per write, not per
record, so each attempt's outcome is logged for all of its records: `confirmed` when the
write returned, `error` with the message when it raised. A failed batch counts as unfinished
and is published again until a write succeeds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.tickets import TICKET_FIELDS, TOPIC
from streamledger.operators.messages import ticket_json
from streamledger.operators.numbering import with_consecutive_ids
from streamledger.sources import fs
from streamledger.sources.tables import file_stream_reader, read_table, stream_table
from streamledger.sources.topic import write_topic
from streamledger.streaming.runner import (
    DRAIN,
    await_drained,
    batch_folder,
    is_complete,
    read_complete,
    with_trigger,
    write_once,
)


DELIVERY_LOG_SCHEMA = (
    "attempt_id bigint, producer_id bigint, run_id bigint, ticket_id string, client_id int, type string, "
    "sent_at timestamp, status string, outcome_at timestamp, partition int, offset bigint, error string"
)


def stream_publish_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log that `publish_batch` writes, as a stream of attempts."""
    return file_stream_reader(spark, DELIVERY_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path)


def outbox_records(outbox: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Outbox rows as topic records plus the ticket columns the delivery log needs."""
    return outbox.select(
        F.encode(F.col("client_id").cast("string"), "UTF-8").alias("key"),
        F.encode(ticket_json(TICKET_FIELDS), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "ticket_id",
        "client_id",
        "type",
    )


def first_attempt_id(spark: SparkSession, log_path: str, batch_id: int) -> int:
    """The first free attempt id for a batch.

    A small side index holds the next free id after each batch (`_next/batch_id=N`) and
    after the last failed attempt of a batch (`_next/failed=N`). Batches follow one another,
    so one or two entries are looked up, however long the log is.
    """
    index = f"{log_path}/_next"
    for entry in (f"{index}/failed={batch_id}", batch_folder(index, batch_id - 1)):
        if is_complete(spark, entry):
            return spark.read.parquet(entry).first()["next_attempt_id"]
    if batch_id == 0:
        return 0
    # the batch before left no entry, as when a log starts in the middle
    earlier = [
        int(n.split("=", 1)[1]) for n in fs.list_names(spark, index)
        if n.startswith("batch_id=") and int(n.split("=", 1)[1]) < batch_id and is_complete(spark, f"{index}/{n}")
    ]
    return spark.read.parquet(batch_folder(index, max(earlier))).first()["next_attempt_id"] if earlier else 0


def publish_batch(
    outbox: DataFrame,
    batch_id: int,
    topic_path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC,
    log_path: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    producer_id: int = 0,
    run_id: int = 0,
) -> str:
    """Publish one batch of outbox rows and log its outcome.

    Returns `confirmed`, or `logged` for a batch that was published before. If the write
    fails, the attempt is logged with its error and the error is raised, so that a stream
    keeps the batch and publishes it again after a restart.

    The log has the delivery log's columns, one row per record with a unique attempt id,
    so the delivery counters run on it directly. A replayed batch whose outcome is already
    logged is not published again; with envelope files each batch id owns one folder, so
    a replay never adds copies.
    """
    if not servers and not topic_path:
        raise ValueError("publish_batch needs Kafka `servers` or a `topic_path` for envelope files")
    spark = outbox.sparkSession
    if log_path and is_complete(spark, batch_folder(log_path, batch_id)):
        return "logged"
    recs = outbox_records(outbox, topic).persist()
    sent_at = _dt.datetime.now(_dt.timezone.utc)
    status, failure = "confirmed", None
    try:
        if servers:
            write_topic(recs, servers, topic, kafka_options)
        else:
            records = recs.select("key", "value", "topic", F.lit(sent_at).cast("timestamp").alias("timestamp"))
            write_once(records, batch_folder(topic_path, batch_id))
    except Exception as exc:  # logged below, then raised
        status, failure = "error", exc
    outcome_at = _dt.datetime.now(_dt.timezone.utc)
    if log_path:
        first = first_attempt_id(spark, log_path, batch_id)
        # record the next free id before the log: the log's completion marker is what a
        # replay checks, so the index is always in place for a batch that counts as logged
        nxt = first + recs.count()
        entry = f"{log_path}/_next/failed={batch_id}" if failure else batch_folder(f"{log_path}/_next", batch_id)
        spark.createDataFrame([(nxt,)], "next_attempt_id bigint").coalesce(1).write.mode("overwrite").parquet(entry)
        numbered = with_consecutive_ids(recs, first, "attempt_id")
        log = numbered.select(
            "attempt_id",
            F.lit(producer_id).cast("long").alias("producer_id"),
            F.lit(run_id).cast("long").alias("run_id"),
            "ticket_id",
            "client_id",
            "type",
            F.lit(sent_at).cast("timestamp").alias("sent_at"),
            F.lit(status).alias("status"),
            F.lit(outcome_at).cast("timestamp").alias("outcome_at"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.lit(str(failure) if failure else None).cast("string").alias("error"),
        )
        # a failed attempt has a folder of its own, so the batch's folder stays free for the next
        folder = -int(sent_at.timestamp() * 1_000_000) if failure else batch_id
        log.write.mode("overwrite").parquet(batch_folder(log_path, folder))
    recs.unpersist()
    if failure:
        raise failure
    return status


def ticket_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every outbox row to a file-backed topic; return the records as written."""
    root = fs.job_dir(spark, "ticket_publish")
    publish_batch(read_table(spark, tables, "outbox_tickets"), 0, f"{root}/topic", log_path=f"{root}/delivery_log")
    return read_published(spark, f"{root}/topic")


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The records of a file-backed topic, from batches whose write completed."""
    df = read_complete(spark, topic_path, "batch_id=")
    if df is None:
        return spark.createDataFrame([], "key binary, value binary, topic string")
    return df.select("key", "value", "topic")


def start_publish(
    outbox: DataFrame,
    checkpoint: str,
    topic_path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC,
    log_path: str | None = None,
    trigger: Mapping[str, object] | None = None,
    producer_id: int = 0,
    run_id: int | None = None,
) -> StreamingQuery:
    """Publish a streamed outbox after each micro-batch, with progress in the checkpoint.

    `run_id` marks this start of the publisher in the log (default: start time in ms).
    """
    run = run_id if run_id is not None else int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1000)

    def each(df: DataFrame, batch_id: int) -> None:
        publish_batch(df, batch_id, topic_path, servers, topic, log_path, producer_id=producer_id, run_id=run)

    w = outbox.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def ticket_publish_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the outbox to a file-backed topic; return the records written."""
    root = fs.job_dir(spark, "ticket_publish_stream")
    q = start_publish(
        stream_table(spark, tables, "outbox_tickets"),
        f"{root}/checkpoint",
        topic_path=f"{root}/topic",
        log_path=f"{root}/delivery_log",
        trigger=DRAIN,
    )
    await_drained(q)
    return read_published(spark, f"{root}/topic")
