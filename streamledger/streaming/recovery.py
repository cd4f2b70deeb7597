"""Recovering a lake whose checkpoint is lost, or that was written with another lake's.

The topic is ingested anew into a new folder with a checkpoint of its own. Rows that the lake
holds already keep their place and their processing time, so what is left to add are missing
rows; rows that the topic doesn't call for are set aside.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamledger.functions.tickets import TOPIC
from streamledger.sources import fs
from streamledger.sources.lake import LAKE_SCHEMA, committed_files, read_lake
from streamledger.streaming.ingest import start_ingest
from streamledger.streaming.runner import DRAIN, await_drained

CONTENT = [c for c in LAKE_SCHEMA.names if c != "last_processed_at"]
#: Equal rows are written from one row that counts them, so many at a time.
REPEAT = 10_000


class Recovery(NamedTuple):
    """`checkpoint` is the one from which ingestion goes on. `rows` holds the recovered rows
    with `added`, true for those that the lake lacked, and `surplus` the rows set aside."""

    checkpoint: str
    rows: str
    surplus: str


def _repeated(df: DataFrame, times: Column) -> DataFrame:
    """Each row as often as `times` says; none for 0 or less."""
    blocks = df.withColumn("_times", times.cast("long")).where("_times > 0").withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / REPEAT))))
    rest = F.least(F.lit(REPEAT), F.col("_times") - F.col("_block") * REPEAT).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), rest))).drop("_times", "_block", "_copy")


def match_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two lakes by content, the columns other than `last_processed_at`.

    Returns a row for each content and processing time of `stored`, with the number of its rows
    to keep (`kept`) and to set aside (`surplus`), and one for each content with `missing` rows,
    stamped with the time in `expected`. The earliest rows are kept. NULL equals NULL."""
    counted = stored.groupBy(*CONTENT, "last_processed_at").agg(F.count(F.lit(1)).alias("stored")).withColumn("expected", F.lit(0).cast("long"))
    wanted = expected.groupBy(*CONTENT).agg(F.max("last_processed_at").alias("last_processed_at"), F.count(F.lit(1)).alias("expected")).withColumn("stored", F.lit(0).cast("long"))
    # a window holds a row for each processing time of one content, however often it is stored
    same = Window.partitionBy(*CONTENT)
    earlier = F.coalesce(F.sum("stored").over(same.orderBy("last_processed_at", "expected").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbers = counted.unionByName(wanted).withColumns({"_wanted": F.sum("expected").over(same), "_held": F.sum("stored").over(same), "_earlier": earlier})
    kept = F.greatest(F.lit(0), F.least(F.col("stored"), F.col("_wanted") - F.col("_earlier")))
    missing = F.when(F.col("expected") > 0, F.greatest(F.lit(0), F.col("_wanted") - F.col("_held"))).otherwise(0)
    return numbers.select(*CONTENT, "last_processed_at", kept.alias("kept"), (F.col("stored") - kept).alias("surplus"), missing.alias("missing"))


def recover_lake(messages: DataFrame, lake: str, topic: str = TOPIC) -> Recovery:
    """Bring a lake to exactly the content of a topic, given as a stream from its first record.

    Afterwards `read_lake` and all other functions for lakes find the recovered rows under the
    old path, and `start_ingest` goes on from the new checkpoint; it refuses any other. Stop the
    ingestion before. The recovered rows count only once all is written, so after a run that
    broke off the lake is as before, and the next run starts afresh. Nothing is deleted.
    """
    spark = messages.sparkSession
    root = f"{lake.rstrip('/')}_recovered/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    found = Recovery(f"{root}/checkpoint", f"{root}/lake_compacted/0/rows", f"{root}/surplus")
    stored = read_lake(spark, lake)[0]
    await_drained(start_ingest(messages, f"{root}/lake", found.checkpoint, topic, trigger=DRAIN))

    match_rows(stored, read_lake(spark, f"{root}/lake")[0]).write.parquet(f"{root}/matched")
    matched = spark.read.parquet(f"{root}/matched")
    _repeated(matched, F.col("surplus")).select(*LAKE_SCHEMA.names).write.parquet(found.surplus)
    kept = _repeated(matched, F.col("kept")).withColumn("added", F.lit(False))
    rows = kept.unionByName(_repeated(matched, F.col("missing")).withColumn("added", F.lit(True)))
    rows.select(*LAKE_SCHEMA.names, "added").write.parquet(found.rows)
    # as after a compaction, these rows stand for the files that the new ingestion wrote
    committed_files(spark, f"{root}/lake").select("file").write.parquet(f"{root}/lake_compacted/0/files")
    fs.touch(spark, f"{root}/_SUCCESS")
    return found
