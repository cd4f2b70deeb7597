"""Named Parquet tables in one folder, read as batches or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from streamledger.sources import fs

# Spark's file source skips files whose modification time is more than `maxFileAge`
# (default: one week) older than the newest file it has seen, after the first batch. A
# file copied in late with its old time kept would be lost; keep every file instead.
KEEP_EVERY_FILE = "36500d"


def file_stream_reader(spark: SparkSession, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A file-stream reader that processes every new file exactly once, whatever its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_EVERY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of `<root>/<name>.parquet` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read `<root>/<name>.parquet` as a file stream with the table's own schema.

    A folder is streamed directly; a single file is streamed through its parent folder
    with a name filter, since a file stream needs a folder.
    """
    path = table_path(root, name)
    reader = file_stream_reader(spark, spark.read.parquet(path).schema, max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
