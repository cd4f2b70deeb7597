"""Audit documents on storage.

Writers never overwrite a document in place: each write goes to a new version folder
(`v=<n>`) through Spark's commit protocol, which marks it complete with `_SUCCESS`.
Readers take the newest complete version, so a crash mid-write leaves the previous
version readable instead of a truncated file.

Producers that still keep one overwritten JSON file each are read with `read_audit_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators.audit import AUDIT_DOC_SCHEMA, NOT_STARTED, READ_ERROR, with_audit_fields
from streamledger.sources import fs


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:020d}"


def write_audit_documents(
    docs: DataFrame, root: str, version: int, key: str = "producer_id", keep_complete: bool = False
) -> str:
    """Write one JSON document per `key` (column `value` holds the text) as version `version`:
    one small table, however many producers there are.

    Re-running the same version replaces it, so a replayed batch never adds documents;
    with `keep_complete` a version that was already completely written is left as it is.
    """
    path = version_path(root, version)
    if keep_complete and "_SUCCESS" in fs.list_names(docs.sparkSession, path):
        return path
    docs.select(key, "value").write.mode("overwrite").parquet(path)
    return path


def latest_complete_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder that carries a `_SUCCESS` marker."""
    versions = sorted(n for n in fs.list_names(spark, root) if n.startswith("v="))
    for name in reversed(versions):
        if "_SUCCESS" in fs.list_names(spark, f"{root.rstrip('/')}/{name}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_audit_documents(spark: SparkSession, root: str, key: str = "producer_id") -> DataFrame:
    """The newest complete set of documents: `key`, raw `value` and the parsed `doc`."""
    path = latest_complete_version(spark, root)
    if path is None:
        df = spark.createDataFrame([], f"value string, {key} bigint")
    else:
        df = spark.read.parquet(path)
    return df.select(F.col(key).cast("bigint").alias(key), "value", F.from_json("value", AUDIT_DOC_SCHEMA).alias("doc"))


def read_audit_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read overwritten-in-place audit files, one whole file per row, and assess each.

    Every expected path gives one row: a missing file is NOT_STARTED with confirmed 0, a
    damaged or zero-byte one READ_ERROR with confirmed 0, as the monitor treats them.
    """
    present = {p for p in paths if fs.exists(spark, p)}
    expected = spark.createDataFrame(
        [(p, fs.qualify(spark, p), p in present) for p in paths], "path string, _file string, _present boolean"
    )
    if present:
        bodies = spark.read.text(sorted(present), wholetext=True).select(
            F.input_file_name().alias("_file"), F.col("value").alias("body")
        )
        assessed = with_audit_fields(bodies.join(expected.drop("_present"), "_file", "inner")).drop("_file", "body")
    else:
        assessed = spark.createDataFrame(
            [], "path string, audit_state string, confirmed bigint, last_update string, audit_time string"
        )
    out = expected.drop("_file").join(assessed, "path", "left")
    # a file that exists but yields no text (zero bytes) is damaged, not absent
    missing_state = F.when(F.col("_present"), F.lit(READ_ERROR)).otherwise(F.lit(NOT_STARTED))
    return out.select(
        "path",
        F.coalesce("audit_state", missing_state).alias("audit_state"),
        F.coalesce("confirmed", F.lit(0)).cast("long").alias("confirmed"),
        "last_update",
        "audit_time",
    )
