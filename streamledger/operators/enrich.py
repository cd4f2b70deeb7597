"""Enrichment of parsed tickets and the whole ingestion transform."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.functions.routing import route_expr
from streamledger.functions.tickets import (
    DEFAULT_TEAM,
    LAKE_COLUMNS,
    SUPPORT_TEAM_RULES,
    TICKET_FIELDS,
    TOPIC,
)
from streamledger.operators.messages import tickets_from_messages


def route(
    df: DataFrame,
    source: str = "type",
    rules: Iterable[tuple[Sequence[str], str]] = SUPPORT_TEAM_RULES,
    default: str = DEFAULT_TEAM,
    out: str = "support_team",
) -> DataFrame:
    """Add a label column from ordered exact-match rules."""
    return df.withColumn(out, route_expr(source, rules, default))


def stamp(df: DataFrame, out: str = "last_processed_at", at: _dt.datetime | None = None) -> DataFrame:
    """Add the processing time: one value per query or micro-batch, or a fixed `at` for replays."""
    return df.withColumn(out, F.current_timestamp() if at is None else F.lit(at).cast("timestamp"))


def routed_tickets(messages: DataFrame, topic: str | None = TOPIC, keep: Sequence[str] = ()) -> DataFrame:
    """Messages of `topic` parsed into tickets with their support team (no time stamp)."""
    if topic is not None:
        messages = messages.where(F.col("topic") == F.lit(topic))
    return route(tickets_from_messages(messages, keep=keep))


def ticket_etl(messages: DataFrame, topic: str | None = TOPIC, at: _dt.datetime | None = None) -> DataFrame:
    """The ingestion transform: envelope rows in, lake rows out, one per message.

    Decode, parse against the ticket schema, flatten, route to a support team and stamp
    the processing time. Narrow projections only, so the plan has no shuffle.
    """
    return stamp(routed_tickets(messages, topic), at=at).select(*LAKE_COLUMNS)


def all_null_ticket() -> Column:
    """True when all six ticket fields are NULL."""
    cond = None
    for f in TICKET_FIELDS:
        c = F.col(f).isNull()
        cond = c if cond is None else cond & c
    return cond


def null_field_count() -> Column:
    """Number of NULL ticket fields, 0 to 6."""
    total = None
    for f in TICKET_FIELDS:
        c = F.col(f).isNull().cast("int")
        total = c if total is None else total + c
    return total
