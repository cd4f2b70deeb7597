"""The support-ticket record: its schema, its label values and the routing rule.

Everything here is a plain value or a Column expression, so it works the same on
batch and streaming DataFrames and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from streamledger.functions.routing import route_expr

TOPIC = "client_tickets"

TICKET_FIELDS = ("ticket_id", "client_id", "creation_date", "request", "type", "priority")

# The ticket as producers write it: one flat JSON object. client_id is a 32-bit integer,
# everything else text; creation_date is ISO-8601 local time and is never cast on ingest.
TICKET_SCHEMA = StructType(
    [
        StructField("ticket_id", StringType(), True),
        StructField("client_id", IntegerType(), True),
        StructField("creation_date", StringType(), True),
        StructField("request", StringType(), True),
        StructField("type", StringType(), True),
        StructField("priority", StringType(), True),
    ]
)

# The five ticket type labels the producers emit (French data values, NFC form).
KNOWN_TYPES = ("Problème Technique", "Facturation", "Demande Info", "Connexion", "Panne Matérielle")

# Routing of the ingestion job: (type labels, support team), checked in this order with exact
# text equality; any other label, NULL included, goes to DEFAULT_TEAM.
SUPPORT_TEAM_RULES = (
    (("Panne Matérielle", "Problème Technique"), "Support Technique"),
    (("Connexion",), "Support Réseau"),
    (("Facturation",), "Support Compta"),
)
DEFAULT_TEAM = "Support Clientèle"

# The lake table: the six ticket fields, then the two columns ingestion adds.
LAKE_COLUMNS = TICKET_FIELDS + ("support_team", "last_processed_at")


def support_team(type_col: Column | str = "type") -> Column:
    """The support team a ticket type routes to under the ingestion rule."""
    return route_expr(type_col, SUPPORT_TEAM_RULES, DEFAULT_TEAM)


def is_known_type(type_col: Column | str = "type") -> Column:
    """True when the label is exactly one of the five known types (NULL gives false)."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c.isin(*KNOWN_TYPES), F.lit(False))
