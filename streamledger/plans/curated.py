"""The clean ticket table for analysts: one typed row per ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.tickets import KNOWN_TYPES, TOPIC, support_team
from streamledger.functions.unicode_forms import repaired_label
from streamledger.operators.messages import tickets_from_messages
from streamledger.sources import fs
from streamledger.sources.tables import read_table


def curate(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One row per ticket_id, from its first record by (timestamp, partition, offset).

    `created_at` is that record's timestamp, as tickets carry local time without an offset. A
    type label that differs from a known one only in case, accents or outer white space is
    repaired, and `rerouted` tells whether that sends the ticket to another team. Records sent
    again change nothing; those without a ticket_id are left to `rejected`."""
    tickets = tickets_from_messages(messages.where(F.col("topic") == topic), keep=["timestamp", "partition", "offset"])
    fields = ["client_id", "request", "type", "priority"]
    first = tickets.where("ticket_id IS NOT NULL").groupBy("ticket_id").agg(F.min(F.struct("timestamp", "partition", "offset", *fields)).alias("r"))
    typed = first.select("ticket_id", "r.*").withColumn("repaired", repaired_label(F.col("type"), KNOWN_TYPES))
    return typed.select(
        "ticket_id", "client_id", F.col("timestamp").alias("created_at"), "request", F.col("repaired").alias("type"), "priority",
        support_team("repaired").alias("support_team"), (support_team("repaired") != support_team("type")).alias("rerouted"),
    )


def rejected(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """The records of the topic that carry no ticket_id, as they are."""
    envelope = ["partition", "offset", "timestamp", "key", "value"]
    return tickets_from_messages(messages.where(F.col("topic") == topic), keep=envelope).where("ticket_id IS NULL").select(*envelope)


def curated_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the curated tickets and, beside them, the rejected records; return the tickets."""
    out = fs.job_dir(spark, "curated_tickets")
    messages = read_table(spark, tables, "ticket_messages")
    rejected(messages).write.parquet(f"{out}/rejects")
    curate(messages).write.parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")
