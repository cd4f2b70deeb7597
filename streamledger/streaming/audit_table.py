"""A small table of each audit file's latest write, kept up to date by a stream.

The history of audit writes grows for as long as producers run, while a health report needs
one row for each file. The stream reads each write once; a report then reads this table in
place of the history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.operators.audit import audit_current_state, current_writes
from streamledger.plans.health import AUDIT_WRITES_SCHEMA
from streamledger.sources import fs
from streamledger.sources.tables import stream_table
from streamledger.streaming.runner import DRAIN, PACK_EVERY, Packer, await_drained, read_complete, with_trigger

COLUMNS = ("path", "producer_id", "snapshot_id", "written_at", "body")


def _latest(rows: DataFrame) -> DataFrame:
    """The latest write of each file, and the batch that brought it."""
    order = F.struct("written_at", "snapshot_id", "producer_id", "body", "batch_id")
    return rows.groupBy("path").agg(F.max(order).alias("_w")).select("path", "_w.*")


def start_audit_table(
    writes: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    pack_every: int = PACK_EVERY,
) -> StreamingQuery:
    """Keep the latest write of each file under `out`. A batch adds the files that it changes,
    and every `pack_every` batches these become one row for each file. Writes may arrive in any
    order; their own time decides."""
    packer = Packer(out, "batch_id=", pack_every, _latest)
    w = writes.select(*COLUMNS).writeStream.foreachBatch(lambda df, batch_id: packer.write(current_writes(df), batch_id))
    return with_trigger(w.option("checkpointLocation", checkpoint), trigger).start()


def read_audit_table(spark: SparkSession, out: str) -> DataFrame:
    """The latest write of each file, in the form that health reports take audit writes in;
    empty before the first batch."""
    rows = read_complete(spark, out, "batch_id=")
    return current_writes(rows) if rows is not None else spark.createDataFrame([], AUDIT_WRITES_SCHEMA).select(*COLUMNS)


def audit_state_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all audit writes into a table of latest writes; return each file's current state."""
    root = fs.job_dir(spark, "audit_state_stream")
    await_drained(start_audit_table(stream_table(spark, tables, "audit_snapshots"), f"{root}/latest", f"{root}/checkpoint", trigger=DRAIN))
    return audit_current_state(read_audit_table(spark, f"{root}/latest"))
