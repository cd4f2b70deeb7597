"""Starting, draining and reading back streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamledger.sources import fs

DRAIN = {"availableNow": True}
PACK_EVERY = 100  # batches after which their folders are packed into one


def with_trigger(writer: DataStreamWriter, trigger: Mapping[str, object] | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments; None keeps Spark's default (batches back to back)."""
    return writer.trigger(**trigger) if trigger else writer


def await_drained(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to `folder` finished (its `_SUCCESS` marker is there)."""
    return "_SUCCESS" in fs.list_names(spark, folder)


def write_once(df: DataFrame, folder: str) -> bool:
    """Write `df` to `folder` unless an earlier run already completed it; returns whether
    it wrote. A replayed micro-batch carries the same rows, so its finished output stands;
    an unfinished one is written again."""
    if is_complete(df.sparkSession, folder):
        return False
    df.write.mode("overwrite").parquet(folder)
    return True


def versioned_writer(root: str, keys: Sequence[str], pack_every: int = PACK_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for updates per `keys`: each micro-batch goes to its own `batch_id=N`
    folder, and every `pack_every` batches the newest row of each key is packed.

    A replayed batch id finds its folder complete and adds nothing.
    """
    packer = Packer(root, "batch_id=", pack_every, lambda rows: newest_per_key(rows, keys))
    return lambda df, batch_id: packer.write(df, batch_id)


def newest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key with the highest `batch_id`."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    newest = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return newest.select(*keys, "_r.*")


class Packer:
    """Writes numbered folders and merges them, so that readers open few, however long a
    stream has run.

    After every `every` folders these become one pack, after as many packs these become one of
    the next level, and so on: a row is stored once for each level, whose number grows with the
    logarithm of the number of folders. With `reduce_rows`, a pack holds what that function
    leaves of all rows so far.

    Merged folders are removed when the next merge is complete, which leaves readers of the old
    ones time to end. Only folders that this object wrote are removed; those of earlier runs
    stay and are no longer read.
    """

    def __init__(self, root: str, prefix: str, every: int = PACK_EVERY, reduce_rows: Callable[[DataFrame], DataFrame] | None = None):
        self.root, self.prefix, self.every, self.reduce_rows = root.rstrip("/"), prefix, every, reduce_rows
        self.made: dict[str, tuple[int, int]] = {}  # own folders and the numbers they cover
        self.merged: list[str] = []

    def write(self, df: DataFrame, number: int) -> None:
        """Write folder `number` unless it is complete, and merge what is due."""
        self._write(df, f"{self.root}/{self.prefix}{number}", (number, number))
        merged = []
        for first, last in self._due(number):
            rows = read_complete(df.sparkSession, self.root, self.prefix, first, last)
            if rows is not None:
                self._write(self.reduce_rows(rows) if self.reduce_rows else rows, f"{self.root}/_packed/{first}-{last}", (first, last))
                merged += [f for f, (a, b) in self.made.items() if first <= a and b <= last and (a, b) != (first, last)]
        if merged:
            for folder in self.merged:
                fs.remove_folder(df.sparkSession, folder)
                del self.made[folder]
            self.merged = [f for f in dict.fromkeys(merged) if f in self.made]

    def _write(self, df: DataFrame, folder: str, numbers: tuple[int, int]) -> None:
        if write_once(df, folder):
            self.made[folder] = numbers

    def _due(self, number: int) -> list[tuple[int, int]]:
        found, width = [], self.every
        while (number + 1) % width == 0:
            found.append((0 if self.reduce_rows else number + 1 - width, number))
            width *= self.every
        return found[:1] if self.reduce_rows else found


def complete_packs(spark: SparkSession, root: str, first: int, last: int | None) -> list[tuple[int, int, str]]:
    """The complete packs between two numbers that no other one contains: first and last number,
    and folder. A pack named by one number begins at 0."""
    packs = f"{root}/_packed"
    ranges = [(*map(int, n.split("-")), n) if "-" in n else (0, int(n), n) for n in fs.list_names(spark, packs)]
    found: list[tuple[int, int, str]] = []
    for a, b, name in sorted(ranges, key=lambda r: (r[0] - r[1], r)):
        inside = any(c <= a and b <= d for c, d, _ in found)
        if first <= a and (last is None or b <= last) and not inside and is_complete(spark, f"{packs}/{name}"):
            found.append((a, b, f"{packs}/{name}"))
    return found


def read_complete(spark: SparkSession, root: str, prefix: str, first: int = 0, last: int | None = None) -> DataFrame | None:
    """Read the `<prefix>N` folders under root whose write completed, keeping N as a column;
    None when there is none. A folder caught mid-write is left out, and folders in a pack are
    read from there. `first` and `last` bound N."""
    root, column = root.rstrip("/"), prefix.removesuffix("=")
    names = fs.list_names(spark, root)  # before the packs, so that a merge that ends in between hides nothing
    parts, covered = [], []
    for a, b, folder in complete_packs(spark, root, first, last):
        rows = spark.read.parquet(folder)
        for c, d in covered:  # packs of another width may overlap
            if c <= b and a <= d:
                rows = rows.where(~F.col(column).between(c, d))
        parts.append(rows)
        covered.append((a, b))
    numbers = [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix)]
    loose = [n for n in sorted(numbers) if n >= first and (last is None or n <= last) and not any(a <= n <= b for a, b in covered)]
    done = [f"{root}/{prefix}{n}" for n in loose if is_complete(spark, f"{root}/{prefix}{n}")]
    if done:
        parts.append(spark.read.option("basePath", root).parquet(*done))
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_latest_per_key(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    values: Sequence[str],
    empty_schema: str | None = None,
) -> DataFrame:
    """From a folder of per-batch updates, the newest row of each key, reading completed
    batch folders only. Before any batch has completed, the result is empty with
    `empty_schema`."""
    df = read_complete(spark, root, "batch_id=")
    if df is None:
        if empty_schema is None:
            raise FileNotFoundError(f"no completed batch under {root}")
        return spark.createDataFrame([], empty_schema)
    return newest_per_key(df, keys).select(*keys, *values)


def wait_for_folders(spark: SparkSession, root: str, prefix: str, count: int, timeout_s: float) -> None:
    """Block until `count` folders `<prefix>0`, `<prefix>1`, ... have been completed under root
    (or time runs out). They are written in order, so the last one tells, also once older ones
    are merged."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        numbers = [int(n.removeprefix(prefix)) for n in fs.list_names(spark, root) if n.startswith(prefix)]
        if any(n >= count - 1 and is_complete(spark, f"{root}/{prefix}{n}") for n in numbers):
            return
        time.sleep(0.5)
    raise TimeoutError(f"fewer than {count} completed {prefix}* folders under {root} after {timeout_s}s")
