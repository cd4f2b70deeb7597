"""Column expressions: ticket schema and routing, time handling, health verdicts."""

from streamledger.functions.health import AUDIT_BATCH_SIZE, STATUSES, health_status
from streamledger.functions.routing import route_expr
from streamledger.functions.tickets import (
    DEFAULT_TEAM,
    KNOWN_TYPES,
    LAKE_COLUMNS,
    SUPPORT_TEAM_RULES,
    TICKET_FIELDS,
    TICKET_SCHEMA,
    TOPIC,
    is_known_type,
    support_team,
)

__all__ = [
    "AUDIT_BATCH_SIZE",
    "DEFAULT_TEAM",
    "KNOWN_TYPES",
    "LAKE_COLUMNS",
    "STATUSES",
    "SUPPORT_TEAM_RULES",
    "TICKET_FIELDS",
    "TICKET_SCHEMA",
    "TOPIC",
    "health_status",
    "is_known_type",
    "route_expr",
    "support_team",
]
