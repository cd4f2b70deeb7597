"""Running counters over streams: delivery counters, audit snapshots, team counts.

Aggregation state lives in the checkpoint; each micro-batch's output is written to a
folder named by its batch id, so a replayed batch never adds rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.tickets import TOPIC
from streamledger.operators.counters import counter_aggregates
from streamledger.operators.enrich import routed_tickets
from streamledger.plans.delivery import COUNTER_COLUMNS, audit_documents, documents_as_totals
from streamledger.sources import fs
from streamledger.sources.audit_files import read_audit_documents, write_audit_documents
from streamledger.sources.tables import stream_table
from streamledger.streaming.runner import (
    DRAIN,
    PACK_EVERY,
    await_drained,
    read_latest_per_key,
    versioned_writer,
    with_trigger,
)


def running_counters(log: DataFrame, keys: Sequence[str] = ("producer_id",)) -> DataFrame:
    """Counters per key over a streamed delivery log, each attempt_id counted once even when
    its copy arrives in a later micro-batch (the seen ids are kept in state)."""
    a = log.select("attempt_id", *keys, "status", "sent_at", "outcome_at").dropDuplicates(["attempt_id"])
    return a.groupBy(*keys).agg(*counter_aggregates(with_pending=False))


def start_delivery_counters(
    log: DataFrame,
    out: str,
    checkpoint: str,
    keys: Sequence[str] = ("producer_id",),
    trigger: Mapping[str, object] | None = None,
    pack_every: int = PACK_EVERY,
) -> StreamingQuery:
    """Update the counters after every micro-batch; changed keys go to `out/batch_id=N`."""
    w = (
        running_counters(log, keys)
        .writeStream.outputMode("update")
        .foreachBatch(versioned_writer(out, keys, pack_every))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(w, trigger).start()


COUNTER_SCHEMA = "sent_attempts bigint, confirmed bigint, errors bigint, start_time timestamp, last_update timestamp"


def read_running_counters(spark: SparkSession, out: str, keys: Sequence[str] = ("producer_id",)) -> DataFrame:
    """The latest counters of every key written so far (empty before the first batch)."""
    key_schema = ", ".join(f"{k} bigint" for k in keys)
    return read_latest_per_key(spark, out, keys, COUNTER_COLUMNS, f"{key_schema}, {COUNTER_SCHEMA}")


def delivery_counters_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the delivery log through running per-producer counters; return the final values."""
    root = fs.job_dir(spark, "delivery_counters_stream")
    q = start_delivery_counters(stream_table(spark, tables, "delivery_log"), f"{root}/counters", f"{root}/checkpoint", trigger=DRAIN)
    await_drained(q)
    return read_running_counters(spark, f"{root}/counters")


def audit_snapshot_writer(audit_root: str):
    """foreachBatch sink: one audit document per producer per batch id, as a new version;
    a replayed batch id whose version is complete adds nothing."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_audit_documents(audit_documents(df), audit_root, batch_id, keep_complete=True)

    return write


def start_audit_snapshots(
    log: DataFrame,
    audit_root: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """After each micro-batch, write every producer's cumulative audit document.

    Complete mode hands each batch all producers seen so far (one row each); the documents
    of batch N form version N, and a replay of N leaves a complete version N as it is.
    """
    w = (
        running_counters(log, ["producer_id"])
        .writeStream.outputMode("complete")
        .foreachBatch(audit_snapshot_writer(audit_root))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(w, trigger).start()


def audit_snapshot_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the delivery log into per-batch audit snapshots; return the latest complete one."""
    root = fs.job_dir(spark, "audit_snapshot_stream")
    q = start_audit_snapshots(stream_table(spark, tables, "delivery_log"), f"{root}/audit", f"{root}/checkpoint", trigger=DRAIN)
    await_drained(q)
    return documents_as_totals(read_audit_documents(spark, f"{root}/audit"))


def running_team_counts(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records routed to each support team, repeats and damaged records included."""
    return routed_tickets(messages, topic).groupBy("support_team").agg(F.count(F.lit(1)).alias("records"))


def start_team_counts(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    topic: str = TOPIC,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    w = (
        running_team_counts(messages, topic)
        .writeStream.outputMode("update")
        .foreachBatch(versioned_writer(out, ["support_team"]))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(w, trigger).start()


def team_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic through running team counts; return the final counts."""
    root = fs.job_dir(spark, "team_counts_stream")
    q = start_team_counts(stream_table(spark, tables, "ticket_messages"), f"{root}/counts", f"{root}/checkpoint", trigger=DRAIN)
    await_drained(q)
    return read_latest_per_key(spark, f"{root}/counts", ["support_team"], ["records"], "support_team string, records bigint")
