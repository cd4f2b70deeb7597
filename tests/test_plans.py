"""Physical-plan shape: the properties that keep these jobs fast on large clusters."""

import contextlib
import io
import re

from streamledger.operators.enrich import ticket_etl
from streamledger.plans import delivery, ingest, topic


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_is_one_stage_with_pruned_pushed_scan(spark, small):
    df = ticket_etl(spark.read.parquet(f"{small}/ticket_messages.parquet"))
    plan = formatted(df)
    assert "Exchange" not in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "EqualTo(topic,client_tickets)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counters_read_only_needed_columns(spark, small):
    plan = formatted(delivery.delivery_counters(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert schemas and all("ticket_id" not in s and "error" not in s for s in schemas)


def window_partition_keys(plan: str) -> list[str]:
    return re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)


BATCH_JOBS = [
    name for name in sorted(__import__("streamledger.jobs", fromlist=["JOBS"]).JOBS)
    if not name.endswith("_stream") and name not in ("lake_health_monitor", "topic_raw_archive", "ticket_stream_ingest_dedup")
]


def test_no_job_runs_python_or_pairs_all_rows(spark, small):
    from streamledger.jobs import JOBS

    for name in BATCH_JOBS:
        plan = executed(JOBS[name](spark, small))
        # Parquet files held as bytes in a column can only be decoded in Python
        python = () if name == "lake_state_unreadable" else ("ArrowEvalPython",)
        for bad in ("BatchEvalPython", *python, "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plans {bad}"


def test_hot_join_keys_are_spread(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = executed(delivery.run_exit_summary(spark, small))
        assert re.search(r"hashpartitioning\(run_id#\d+L?, _salt#\d+", runs)
        backlog = executed(ingest.ingest_backlog_by_partition(spark, small))
        assert re.search(r"Filter isnotnull\(.*ticket_id", backlog) and "LeftAnti" in backlog
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
