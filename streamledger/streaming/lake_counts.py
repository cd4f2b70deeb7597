"""Counting a growing lake again and again, without opening a file twice."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.sources import fs
from streamledger.sources.lake import AVAILABLE, LAKE_SCHEMA, MISSING, UNREADABLE, committed_files, compactions, current_lake, live_files
from streamledger.streaming.runner import Packer, read_complete

FILE = ["name", "length", "modified"]


class LakeCounter:
    """`count_lake` for callers that count often: it keeps the rows of each file in `ledger`.

    A call lists the committed files, opens those that are not in the ledger with their present
    size and time, and adds up the rows of all. What it opens follows what was stored since the
    last call, not the size of the lake. One that can't be read makes the lake UNREADABLE, and
    is tried again by the next call. A file damaged after it was counted without a change of
    size or time is not noticed. Use one counter for a ledger at a time.
    """

    def __init__(self, ledger: str):
        self.ledger = ledger.rstrip("/")
        self.packer = Packer(self.ledger, "count=")
        self.next: int | None = None

    def __call__(self, spark: SparkSession, path: str) -> tuple[int, str]:
        """Committed lake rows and the lake state."""
        path = current_lake(spark, path)
        if not fs.exists(spark, path):
            return 0, MISSING
        try:
            done = compactions(spark, path)
            files = reduce(DataFrame.unionByName, [live_files(spark, path, done), *[committed_files(spark, f"{d}/rows") for d in done]])
            known = read_complete(spark, self.ledger, "count=")
            new = files if known is None else files.join(known, FILE, "left_anti")
            found = new.collect()  # those stored since the last call
            if found:
                self._count(spark, found, new.schema)
                known = read_complete(spark, self.ledger, "count=")
            total = files.join(known, FILE).agg(F.sum("rows")).first()[0] if known is not None else 0
            return total or 0, AVAILABLE
        except AnalysisException:
            return 0, UNREADABLE
        except Exception as exc:  # only damaged files become a state; anything else propagates
            if "FAILED_READ_FILE" in str(exc):
                return 0, UNREADABLE
            raise

    def _count(self, spark: SparkSession, found: list[Row], schema: StructType) -> None:
        if self.next is None:
            numbers = [int(n.removeprefix("count=")) for n in fs.list_names(spark, self.ledger) if n.startswith("count=")]
            packed = [int(n.split("-")[-1]) for n in fs.list_names(spark, f"{self.ledger}/_packed")]
            self.next = max([-1, *numbers, *packed]) + 1
        rows = spark.read.schema(LAKE_SCHEMA).parquet(*[r.file for r in found]).groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        counted = spark.createDataFrame(found, schema).join(rows, "name", "left").select(*FILE, F.coalesce("rows", F.lit(0)).alias("rows"))
        self.packer.write(counted, self.next)
        self.next += 1
