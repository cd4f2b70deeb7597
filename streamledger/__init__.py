"""streamledger: streaming ingestion and pipeline reconciliation on Spark.

Keyed JSON messages are parsed against a declared schema, routed by rules and appended
to a checkpointed Parquet lake; delivery logs and audit documents are counted and
reconciled with what the lake stores. Every transform is a DataFrame function that runs
on batches and streams alike.

The most used building blocks are importable from here; every job by name is in
`streamledger.jobs.JOBS`.
"""

from streamledger.functions.health import health_status
from streamledger.functions.tickets import TICKET_SCHEMA, support_team
from streamledger.operators.counters import delivery_counters, merge_counters
from streamledger.operators.enrich import route, stamp, ticket_etl
from streamledger.operators.messages import encode_messages, tickets_from_messages
from streamledger.operators.reconcile import classify, count_stored, reconcile
from streamledger.plans.health import file_health_report, health_report_frame
from streamledger.sources.lake import read_lake
from streamledger.sources.topic import read_topic, stream_topic_files, write_topic
from streamledger.streaming.ingest import start_ingest, start_ingest_dedup
from streamledger.streaming.monitor import start_file_monitor, start_monitor

__version__ = "0.1.0"

__all__ = [
    "TICKET_SCHEMA",
    "classify",
    "count_stored",
    "delivery_counters",
    "encode_messages",
    "file_health_report",
    "health_report_frame",
    "health_status",
    "merge_counters",
    "read_lake",
    "read_topic",
    "reconcile",
    "route",
    "stamp",
    "start_file_monitor",
    "start_ingest",
    "start_ingest_dedup",
    "start_monitor",
    "stream_topic_files",
    "support_team",
    "ticket_etl",
    "tickets_from_messages",
    "write_topic",
]
