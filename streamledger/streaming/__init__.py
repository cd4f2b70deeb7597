"""Streaming jobs: ingestion, running counters, audit snapshots, publishing, archiving and
the health monitor. Each is checkpointed and idempotent per micro-batch."""
