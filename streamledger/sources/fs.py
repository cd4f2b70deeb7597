"""File-system checks and job folders, through Hadoop's FileSystem so any cluster store works."""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext when this session has one in Python (not under Spark Connect)."""
    try:
        sc = spark.sparkContext
        return sc if sc._jvm is not None else None
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def _jvm_fs(spark: SparkSession, path: str):
    sc = _context(spark)
    if sc is None:
        raise RuntimeError(f"checking {path} needs a session with a SparkContext; Spark Connect has none")
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path (file or folder) exists."""
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as `input_file_name()` reports files."""
    fs, p = _jvm_fs(spark, path)
    return str(fs.makeQualified(p).toUri().toString())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist; returns its path."""
    fs, p = _jvm_fs(spark, path)
    fs.mkdirs(p)
    return path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it, unless it exists."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all in it. Only for folders that the calling job made itself."""
    fs, p = _jvm_fs(spark, path)
    fs.delete(p, True)


def visible_names(spark: SparkSession, path: str) -> list[str]:
    """Entries of a folder that are not hidden bookkeeping files (`_` or `.` prefix)."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from `spark.checkpoint.dir` (or the context's checkpoint dir); jobs that write
    intermediate tables, stream checkpoints or reports put them under it. When neither is
    set, a local session uses its warehouse folder; on a cluster that is an error, since
    executors may not share it.
    """
    sc = _context(spark)
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc is None or not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_streamledger"
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/streamledger/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
