"""Message payloads: decode, parse, flatten, and the reverse encoding.

All of these are row-wise projections (no shuffle), valid on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.functions.tickets import TICKET_FIELDS, TICKET_SCHEMA


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def parse_payload(text: Column, schema: StructType) -> Column:
    """Parse JSON text against a fixed schema, PERMISSIVE: a field of the wrong type is NULL
    while the others survive (`spark.sql.json.enablePartialResults`, on by default);
    unparseable text, JSON null, arrays, scalars and NULL give a NULL or all-NULL struct.
    Keys match case-sensitively and the last duplicate wins."""
    return F.from_json(text, schema)


def decode_payload(df: DataFrame, value: str = "value", out: str = "payload") -> DataFrame:
    """Add the payload as text."""
    return df.withColumn(out, payload_text(value))


def parse_json(df: DataFrame, schema: StructType, source: str = "payload", out: str = "data") -> DataFrame:
    """Add the parsed payload struct."""
    return df.withColumn(out, parse_payload(F.col(source), schema))


def flatten(df: DataFrame, struct_col: str = "data", keep: Sequence[str] = ()) -> DataFrame:
    """Lift the struct's fields to top-level columns, in schema order, after `keep`."""
    return df.select(*keep, f"{struct_col}.*")


def tickets_from_messages(messages: DataFrame, keep: Sequence[str] = (), schema: StructType = TICKET_SCHEMA) -> DataFrame:
    """One row per message: the kept envelope columns, then the ticket fields.

    A tombstone or an unparseable payload yields a row of NULL fields, never a lost row.
    The JSON reader decodes the bytes as UTF-8 itself, turning invalid sequences into
    U+FFFD, so the payload is not repaired separately before parsing.
    """
    parsed = messages.select(*keep, parse_payload(F.col("value").cast("string"), schema).alias("_t"))
    return parsed.select(*keep, *[F.col(f"_t.{f.name}").alias(f.name) for f in schema.fields])


def ticket_json(fields: Sequence[str] = TICKET_FIELDS) -> Column:
    """The ticket as one JSON object text with exactly these keys; NULL fields are written as
    JSON null so every record has the same keys."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def encode_messages(
    df: DataFrame,
    key: str = "client_id",
    fields: Sequence[str] = TICKET_FIELDS,
    topic: str | None = None,
) -> DataFrame:
    """Rows to topic records: value is the UTF-8 JSON of `fields`, key is `key` as decimal
    text in UTF-8 (NULL when the key is NULL)."""
    cols = [
        F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
        F.encode(ticket_json(fields), "UTF-8").alias("value"),
    ]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)
