"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamledger.plans import audit, central, curated, delivery, health, ingest, lag, lake, sites, topic, trace
from streamledger.streaming import archive, attempt_ranges, audit_table, chain, counters, monitor, publish
from streamledger.streaming import ingest as stream_ingest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # ingestion and payloads
    "ticket_batch_ingest": ingest.ticket_batch_ingest,
    "ticket_stream_ingest": stream_ingest.ticket_stream_ingest,
    "ticket_stream_ingest_dedup": stream_ingest.ticket_stream_ingest_dedup,
    "topic_kafka_ingest": stream_ingest.topic_kafka_ingest,
    "lake_backfill": ingest.lake_backfill,
    "payload_quarantine": ingest.payload_quarantine,
    "payload_quality_by_partition": ingest.payload_quality_by_partition,
    "unrouted_type_labels": ingest.unrouted_type_labels,
    "team_daily_volume": ingest.team_daily_volume,
    "team_counts_stream": counters.team_counts_stream,
    "topic_raw_archive": archive.topic_raw_archive,
    "ingest_backlog_by_partition": ingest.ingest_backlog_by_partition,
    "ingest_lag_history": lag.ingest_lag_history,
    "curated_tickets": curated.curated_tickets,
    # publishing
    "ticket_publish": publish.ticket_publish,
    "ticket_publish_stream": publish.ticket_publish_stream,
    "outbox_to_lake": chain.outbox_to_lake,
    # delivery log
    "delivery_counters": delivery.delivery_counters,
    "delivery_counters_by_type": delivery.delivery_counters_by_type,
    "delivery_errors_by_reason": delivery.delivery_errors_by_reason,
    "producer_audit_write": delivery.producer_audit_write,
    "counter_resume": delivery.counter_resume,
    "delivery_counters_stream": counters.delivery_counters_stream,
    "audit_snapshot_stream": counters.audit_snapshot_stream,
    "attempt_range_counters": attempt_ranges.attempt_range_counters,
    "ack_latency_quantiles": delivery.ack_latency_quantiles,
    "ack_offset_check": delivery.ack_offset_check,
    "pending_outcomes": delivery.pending_outcomes,
    "producer_clock_skew": delivery.producer_clock_skew,
    "run_exit_summary": delivery.run_exit_summary,
    "hourly_delivery_rates": delivery.hourly_delivery_rates,
    # audit documents
    "audit_current_state": audit.audit_current_state,
    "audit_counter_resets": audit.audit_counter_resets,
    "audit_log_drift": audit.audit_log_drift,
    "audit_state_stream": audit_table.audit_state_stream,
    # health and reconciliation
    "lake_health_report": health.lake_health_report,
    "lake_health_monitor": monitor.lake_health_monitor,
    "reconcile_by_type": health.reconcile_by_type,
    "reconcile_by_team": health.reconcile_by_team,
    "reconcile_by_client": health.reconcile_by_client,
    "lost_tickets": health.lost_tickets,
    "ghost_tickets": health.ghost_tickets,
    "daily_delivery_completeness": health.daily_delivery_completeness,
    "lake_state_unreadable": sites.lake_state_unreadable,
    "central_lake_load": central.central_lake_load,
    "lake_content_check": trace.lake_content_check,
    "ticket_trace": trace.ticket_trace,
    # lake and topic analytics
    "client_hot_cold_view": trace.client_hot_cold_view,
    "lake_duplicate_tickets": lake.lake_duplicate_tickets,
    "lake_dedup": lake.lake_dedup,
    "lake_counts_by_team_priority": lake.lake_counts_by_team_priority,
    "client_ticket_counts": lake.client_ticket_counts,
    "ingest_latency_quantiles": lake.ingest_latency_quantiles,
    "topic_duplicate_records": topic.topic_duplicate_records,
    "partition_offset_summary": topic.partition_offset_summary,
    "offset_gaps": topic.offset_gaps,
    "hot_keys_topk": topic.hot_keys_topk,
    "late_record_delays": topic.late_record_delays,
}
