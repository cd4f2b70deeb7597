"""The ticket lake: an append-only, unpartitioned Parquet folder.

A folder written by a streaming file sink carries a `_spark_metadata` log; Spark's
Parquet reader then lists only the files that log committed, so files left by failed
or foreign writers are not counted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from streamledger.sources import fs

LAKE_SCHEMA = StructType(
    [
        StructField("ticket_id", StringType(), True),
        StructField("client_id", IntegerType(), True),
        StructField("creation_date", StringType(), True),
        StructField("request", StringType(), True),
        StructField("type", StringType(), True),
        StructField("priority", StringType(), True),
        StructField("support_team", StringType(), True),
        StructField("last_processed_at", TimestampType(), True),
    ]
)

AVAILABLE = "AVAILABLE"
MISSING = "MISSING"
UNREADABLE = "UNREADABLE"


def current_lake(spark: SparkSession, path: str) -> str:
    """Where the rows of a lake lie now: in its folder, or where its last complete recovery
    put them (see `streaming.recovery`)."""
    root = path.rstrip("/") + "_recovered"
    done = [n for n in sorted(fs.visible_names(spark, root)) if "_SUCCESS" in fs.list_names(spark, f"{root}/{n}")]
    return f"{root}/{done[-1]}/lake" if done else path


def read_lake(spark: SparkSession, path: str, schema: StructType = LAKE_SCHEMA) -> tuple[DataFrame, str]:
    """Read the lake with a fixed schema and say whether it could be read.

    A missing path gives an empty table and MISSING; a path Spark cannot plan a read of
    gives an empty table and UNREADABLE. An empty folder is AVAILABLE with no rows.
    """
    empty = spark.createDataFrame([], schema)
    path = current_lake(spark, path)
    if not fs.exists(spark, path):
        return empty, MISSING
    try:
        done = compactions(spark, path)  # listed once: what ends later is no part of this read
        if done:
            parts = [[f"{folder}/rows" for folder in done], uncompacted_files(spark, path, done)]
        else:
            parts = [[folder] for folder in _folders(spark, path)]
        df = reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(*p) for p in parts if p])
        df.schema  # plan the read now so listing and metadata-log errors surface here
        return df, AVAILABLE
    except AnalysisException:  # the monitor reports an unreadable lake instead of failing
        return empty, UNREADABLE


def count_lake(spark: SparkSession, path: str) -> tuple[int, str]:
    """Committed lake rows and the lake state; a file Spark fails to read makes the lake
    UNREADABLE with 0 rows instead of failing the caller. Only the row count comes back
    to the driver."""
    lake, state = read_lake(spark, path)
    if state != AVAILABLE:
        return 0, state
    try:
        return lake.count(), AVAILABLE
    except Exception as exc:  # only damaged files become a state; anything else propagates
        if "FAILED_READ_FILE" in str(exc):
            return 0, UNREADABLE
        raise


def batch_rows_path(path: str) -> str:
    """The folder beside a streamed lake for rows that batch jobs add to it.

    Readers of a streamed lake see only the files in its sink log, which batch writes don't
    enter. `read_lake` and `count_lake` read both folders."""
    return path.rstrip("/") + "_batch_rows"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the lake's rows. They are read one by one, as Spark follows a sink
    log only in a folder read alone."""
    return [path, *([batch_rows_path(path)] if fs.exists(spark, batch_rows_path(path)) else [])]


def compactions(spark: SparkSession, path: str) -> list[str]:
    """The finished compactions of a lake: folders with `rows` and the `files` they replace."""
    root = path.rstrip("/") + "_compacted"
    return [f"{root}/{n}" for n in sorted(fs.list_names(spark, root)) if "_SUCCESS" in fs.list_names(spark, f"{root}/{n}/files")]


def committed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The committed data files of a folder: `file` (its path), `name`, `length` and `modified`.

    The files are listed by tasks and not opened."""
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.element_at(F.split("path", "/"), -1).alias("name"), "length", F.col("modificationTime").alias("modified")
    )
    return files.where("name not like '\\_%' and name not like '.%'")


def live_files(spark: SparkSession, path: str, done: Sequence[str]) -> DataFrame:
    """The `committed_files` of a lake that none of the compactions `done` replaces.

    File names are unique in a lake, so the names tell them apart."""
    files = reduce(DataFrame.unionByName, [committed_files(spark, folder) for folder in _folders(spark, path)])
    if not done:
        return files
    replaced = spark.read.parquet(*[f"{d}/files" for d in done]).select(F.element_at(F.split("file", "/"), -1).alias("name"))
    return files.join(replaced, "name", "left_anti").select(files.columns)


def uncompacted_files(spark: SparkSession, path: str, done: Sequence[str] | None = None) -> list[str]:
    """Committed lake files that no finished compaction replaces, of those in `done` if given.

    A reader that has listed the compactions must pass them on. One that ends after that list
    was made would otherwise hide its old files while its new ones are not read. Names of
    replaced files don't come to the driver."""
    return [r.file for r in live_files(spark, path, compactions(spark, path) if done is None else done).select("file").toLocalIterator()]


def compact_lake(spark: SparkSession, path: str, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Rewrite the lake's small files as few files near `target_bytes`; returns how many it replaced.

    The new files lie beside the lake in `<lake>_compacted`, with the list of the files they
    replace written last. Until that list is complete `read_lake` reads the old files, and from
    then on the new ones, so a run that breaks off changes nothing. The lake folder itself is
    not touched: a running ingestion goes on from its checkpoint, and what it appends is read
    as before and taken by the next compaction. Replaced files stay until their owner removes
    them. Run one compaction of a lake at a time.
    """
    path = current_lake(spark, path)
    files = uncompacted_files(spark, path)
    if len(files) < 2:
        return 0
    rows = spark.read.schema(LAKE_SCHEMA).parquet(*files)
    sizes = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = sizes.agg(F.sum("file_size")).first()[0] or 0
    out = f"{path.rstrip('/')}_compacted/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    rows.repartition(max(1, round(total / target_bytes))).write.parquet(f"{out}/rows")
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{out}/files")
    return len(files)


def append_lake(rows: DataFrame, path: str) -> None:
    """Append a batch of enriched tickets to the lake (one Spark job, atomic commit)."""
    path = current_lake(rows.sparkSession, path)
    streamed = "_spark_metadata" in fs.list_names(rows.sparkSession, path)
    rows.write.mode("append").parquet(batch_rows_path(path) if streamed else path)


def has_committed_data(spark: SparkSession, path: str) -> bool:
    """True when the lake folder holds data files or a sink log."""
    names = fs.list_names(spark, path)
    return "_spark_metadata" in names or any(not n.startswith(("_", ".")) for n in names)


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has recorded at least one batch."""
    return bool(fs.visible_names(spark, f"{checkpoint}/offsets"))


def checkpoint_committed(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has completed at least one batch."""
    return bool(fs.visible_names(spark, f"{checkpoint}/commits"))


OWNER = "_ingestion"


def owners(spark: SparkSession, folder: str) -> list[str]:
    """The identities written into a lake or a checkpoint."""
    return fs.visible_names(spark, f"{folder}/{OWNER}")


def _last_batch(spark: SparkSession, log: str) -> int:
    """The highest batch in a streaming log; -1 for an empty one."""
    return max((int(n.split(".")[0]) for n in fs.visible_names(spark, log) if n.split(".")[0].isdigit()), default=-1)


def _same_history(spark: SparkSession, lake: str, checkpoint: str) -> bool:
    """Whether a lake's sink log ends where a checkpoint's batches do. The sink writes a batch
    after the checkpoint has planned it and before it is complete there."""
    stored = _last_batch(spark, f"{lake}/_spark_metadata")
    return _last_batch(spark, f"{checkpoint}/commits") <= stored <= _last_batch(spark, f"{checkpoint}/offsets")


def guard_new_checkpoint(spark: SparkSession, lake: str, checkpoint: str) -> None:
    """Refuse a checkpoint and a lake that do not belong together; tie new ones to each other.

    The file sink skips batch ids its log already committed, so the checkpoint of another lake,
    or a new one over an old lake, would silently drop records; and a checkpoint that completed
    batches would not write them again into a lake that lost its sink log.

    At the first start both get the same identity, an empty file in `_ingestion`. From then on
    both must hold it. A lake and a checkpoint from before there were identities are tied
    together at their next start, if their logs end with the same batch.
    """
    if not checkpoint_started(spark, checkpoint) and has_committed_data(spark, lake):
        raise RuntimeError(
            f"lake {lake} already holds data but checkpoint {checkpoint} is new: "
            "resume with the lake's own checkpoint or write to an empty lake"
        )
    if checkpoint_committed(spark, checkpoint) and "_spark_metadata" not in fs.list_names(spark, lake):
        raise RuntimeError(
            f"checkpoint {checkpoint} has completed batches but lake {lake} has no sink log: "
            "those batches would not be written again; use a new checkpoint and an empty lake"
        )
    of_lake, of_checkpoint = owners(spark, lake), owners(spark, checkpoint)
    # a first start that broke off has marked the checkpoint alone, and nothing is stored yet
    broken_off = not of_lake and not has_committed_data(spark, lake)
    if of_lake == of_checkpoint and len(of_lake) == 1:
        return
    if of_lake or len(of_checkpoint) > 1 or (of_checkpoint and not broken_off):
        raise RuntimeError(f"checkpoint {checkpoint} belongs to another lake than {lake}: resume with the lake's own checkpoint")
    if not _same_history(spark, lake, checkpoint):
        raise RuntimeError(f"the batches of checkpoint {checkpoint} are not those stored in lake {lake}: resume with the lake's own checkpoint")
    identity = of_checkpoint[0] if of_checkpoint else uuid.uuid4().hex
    fs.touch(spark, f"{checkpoint}/{OWNER}/{identity}")
    fs.touch(spark, f"{lake}/{OWNER}/{identity}")
