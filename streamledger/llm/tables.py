"""Intermediate tables in the cluster's shared folder, and keys that tell rows apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.sources import fs

ROW_KEYS = ["_row_id", "_row_text"]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under spark.checkpoint.dir and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs
    only its running tasks."""
    spark = df.sparkSession
    path = fs.job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`docs` as four columns whose names can't clash with its own: `_text`, a struct
    `_others` of the remaining columns, and ROW_KEYS.

    ROW_KEYS are hashes of the id and of the text. They are never NULL, equal rows share
    them, and they keep rows with a NULL or repeated id apart."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(
        F.struct(*others).alias("_others"),
        text.alias("_text"),
        F.xxhash64(F.col(f"`{id_col}`")).alias(ROW_KEYS[0]),
        F.xxhash64(text).alias(ROW_KEYS[1]),
    )


def unpacked(df: DataFrame, docs: DataFrame, text_col: str, new: Sequence[str] = ()) -> DataFrame:
    """The columns of `docs` in their order, from `_text` and `_others`, and then `new`.
    A column of `docs` with the name of a new one gives way to it."""
    own = [F.col("_text").alias(c) if c == text_col else F.col(f"_others.`{c}`").alias(c) for c in docs.columns if c not in new]
    return df.select(*own, *new)
