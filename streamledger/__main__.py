"""Command line: run a job over a tables folder, ingest a live topic, or keep the monitor running.

    python -m streamledger run lake_health_report /data/tables --show 20
    python -m streamledger run reconcile_by_type /data/tables --out /data/reports/by_type
    python -m streamledger ingest --servers broker:9092 --lake /data/lake --checkpoint /data/lake_ck
    python -m streamledger publish --outbox /data/outbox --servers broker:9092 --log /data/delivery_log --checkpoint /data/pub_ck
    python -m streamledger compact /data/lake --target-mb 256
    python -m streamledger monitor /data/tables --out /data/health --checkpoint /data/health_ck
    python -m streamledger monitor /data/lake --audit-file /data/audit_producer.json --out /data/health --checkpoint /data/ck

Under spark-submit the cluster's master and `spark.checkpoint.dir` apply; `--master`
is for local runs.
"""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql.streaming import StreamingQuery

from streamledger.functions.tickets import TOPIC
from streamledger.jobs import JOBS
from streamledger.session import build_session


def _await(*queries: StreamingQuery) -> None:
    """Wait until one of the queries ends; then, or on SIGTERM, stop them all. A failure is
    raised, and a stop lets the command exit with 0. A restart goes on from the checkpoints."""
    stop = threading.Event()
    before = signal.signal(signal.SIGTERM, lambda *_: stop.set())
    try:
        while not stop.is_set() and not any(q.awaitTermination(1) for q in queries):
            pass
    finally:
        for q in queries:
            q.stop()
        signal.signal(signal.SIGTERM, before)


def _args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="streamledger")
    p.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job and show or save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")

    ing = sub.add_parser("ingest", help="stream a broker topic into the Parquet lake until stopped")
    ing.add_argument("--servers", required=True)
    ing.add_argument("--topic", default=TOPIC)
    ing.add_argument("--lake", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--max-offsets-per-trigger", type=int, default=None)
    ing.add_argument("--min-partitions", type=int, default=None, help="read with at least this many tasks")
    ing.add_argument("--once", action="store_true", help="process what is available, then stop")

    pub = sub.add_parser("publish", help="publish an outbox folder as it grows, until stopped")
    pub.add_argument("--outbox", required=True, help="folder of outbox Parquet files")
    pub.add_argument("--checkpoint", required=True)
    pub.add_argument("--log", required=True, help="where the delivery log of each batch goes")
    pub.add_argument("--servers", help="Kafka brokers; without them records go to --topic-path")
    pub.add_argument("--topic", default=TOPIC)
    pub.add_argument("--topic-path", help="folder of envelope files standing in for the topic")
    pub.add_argument("--audit", help="keep the producer's audit document under this folder")
    pub.add_argument("--producer-id", type=int, default=0)
    pub.add_argument("--once", action="store_true", help="publish what is available, then stop")

    mon = sub.add_parser("monitor", help="append a health report every interval until stopped")
    mon.add_argument("tables", help="tables folder (audit writes and lake), or the lake folder with --audit or --audit-file")
    mon.add_argument("--audit-file", action="append", help="audit file overwritten in place; repeat for several")
    mon.add_argument("--audit", help="folder of audit documents kept by `publish --audit`")
    mon.add_argument("--out", required=True)
    mon.add_argument("--checkpoint", required=True)
    mon.add_argument("--interval", default="5 seconds")

    com = sub.add_parser("compact", help="rewrite the small files of a lake as few large ones")
    com.add_argument("lake")
    com.add_argument("--target-mb", type=int, default=256)
    return p.parse_args(argv)


def _trigger(once: bool):
    return {"availableNow": True} if once else None


def main(argv=None) -> None:
    a = _args(argv)
    spark = build_session("streamledger", master=a.master)
    if a.command == "run":
        df = JOBS[a.job](spark, a.tables)
        if a.out:
            df.write.mode("errorifexists").parquet(a.out)
        if a.show:
            df.show(a.show, truncate=False)
        if not a.out and not a.show:
            df.write.format("noop").mode("overwrite").save()
    elif a.command == "ingest":
        from streamledger.sources.topic import read_topic
        from streamledger.streaming.ingest import start_ingest

        opts = {}
        if a.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(a.max_offsets_per_trigger)
        if a.min_partitions:
            opts["minPartitions"] = str(a.min_partitions)
        stream = read_topic(spark, a.servers, a.topic, opts)
        _await(start_ingest(stream, a.lake, a.checkpoint, a.topic, trigger=_trigger(a.once)))
    elif a.command == "publish":
        from streamledger.sources.tables import file_stream_reader
        from streamledger.sources import fs
        from streamledger.streaming.counters import start_audit_snapshots
        from streamledger.streaming.publish import start_publish, stream_publish_log

        if not a.servers and not a.topic_path:
            raise SystemExit("publish needs --servers or --topic-path")
        outbox = file_stream_reader(spark, spark.read.parquet(a.outbox).schema).parquet(a.outbox)
        publishing = start_publish(
            outbox, a.checkpoint, topic_path=a.topic_path, servers=a.servers, topic=a.topic,
            log_path=a.log, producer_id=a.producer_id, trigger=_trigger(a.once),
        )
        if a.once or not a.audit:
            _await(publishing)
        if a.audit:
            log = stream_publish_log(spark, fs.ensure_dir(spark, a.log))
            auditing = start_audit_snapshots(log, a.audit, f"{a.checkpoint}_audit", trigger=_trigger(a.once))
            _await(auditing, *([] if a.once else [publishing]))
    elif a.command == "compact":
        from streamledger.sources.lake import compact_lake

        print(compact_lake(spark, a.lake, a.target_mb * 1024 * 1024), "files replaced")
    elif a.audit:
        from streamledger.streaming.monitor import start_documents_monitor

        _await(start_documents_monitor(spark, a.audit, a.tables, a.out, a.checkpoint, a.interval))
    elif a.audit_file:
        from streamledger.streaming.monitor import start_file_monitor

        _await(start_file_monitor(spark, a.audit_file, a.tables, a.out, a.checkpoint, a.interval))
    else:
        from streamledger.plans.health import audit_writes
        from streamledger.sources.tables import table_path
        from streamledger.streaming.monitor import start_monitor

        q = start_monitor(
            spark,
            lambda: audit_writes(spark, a.tables),
            table_path(a.tables, "lake_tickets"),
            a.out,
            a.checkpoint,
            a.interval,
        )
        _await(q)


if __name__ == "__main__":
    main()
