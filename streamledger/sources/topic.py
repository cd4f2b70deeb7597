"""The message topic: a Kafka-compatible broker, or Parquet files with the broker's envelope.

Spark's Kafka source delivers rows of ENVELOPE_SCHEMA. The same rows stored as Parquet
files stand in for the topic offline (archives, replays, tests): every downstream
operator only sees the envelope columns, so both feeds run the same jobs.

The Kafka functions need the `spark-sql-kafka-0-10_2.13` package on the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from streamledger.sources.tables import file_stream_reader

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# Consumer settings of the ingestion job: start from the earliest offset on first start,
# reconnect with a backoff growing from 1 s to 10 s.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "kafka.reconnect.backoff.ms": "1000",
    "kafka.reconnect.backoff.max.ms": "10000",
}

# Producer delivery settings: acknowledgement by all replicas, practically unbounded
# retries, 10 ms linger to batch records, gzip compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "1000000",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}


# Spark's Kafka connector for Spark 4 / Scala 2.13; it must be on the cluster's classpath.
KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13"


def _kafka_missing(exc: AnalysisException) -> RuntimeError:
    return RuntimeError(f"the Kafka source/sink is not available; add the {KAFKA_PACKAGE} package: {exc}")


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
    stream: bool = True,
) -> DataFrame:
    """Subscribe to a topic (stream) or read its retained records (batch).

    `options` override CONSUMER_OPTIONS; pass `maxOffsetsPerTrigger` to bound micro-batches
    and `minPartitions` to split large topic partitions over more tasks.
    """
    opts = {**CONSUMER_OPTIONS, **(options or {})}
    if not stream:
        opts.setdefault("endingOffsets", "latest")
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in opts.items():
        reader = reader.option(k, v)
    try:
        return reader.load()
    except AnalysisException as exc:
        if "kafka" in str(exc).lower():
            raise _kafka_missing(exc) from exc
        raise


def write_topic(messages: DataFrame, servers: str, topic: str, options: Mapping[str, str] | None = None) -> None:
    """Batch-publish (key, value) rows to a topic with the producer delivery settings."""
    w = messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    w = w.option("topic", topic)
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        w = w.option(k, v)
    try:
        w.save()
    except AnalysisException as exc:
        if "kafka" in str(exc).lower():
            raise _kafka_missing(exc) from exc
        raise


def stream_to_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str, options: Mapping[str, str] | None = None):
    """Continuously publish a stream of (key, value) rows with the producer delivery settings.

    Progress is kept in `checkpoint`; Spark's Kafka sink is at-least-once, so a replayed
    micro-batch may publish some records twice.
    """
    w = (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        w = w.option(k, v)
    try:
        return w.start()
    except AnalysisException as exc:
        if "kafka" in str(exc).lower():
            raise _kafka_missing(exc) from exc
        raise


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of envelope files (an archived or offline topic)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of envelope files as if it were the topic; new files are new records,
    each read once whatever its modification time."""
    return file_stream_reader(spark, ENVELOPE_SCHEMA, max_files_per_trigger).parquet(path)
