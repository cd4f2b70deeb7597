"""The whole pipeline on one folder, and compaction of a lake that is still being written."""

from frames import spark_rows
from streamledger.functions.tickets import TICKET_FIELDS
from streamledger.plans.health import documents_health_report
from streamledger.sources.lake import LAKE_SCHEMA, compact_lake, count_lake, read_lake, uncompacted_files
from streamledger.sources.tables import file_stream_reader, read_table
from streamledger.sources.topic import stream_topic_files
from streamledger.streaming.chain import run_chain
from streamledger.streaming.ingest import start_ingest
from streamledger.streaming.runner import DRAIN, await_drained


def _report(spark, root):
    return documents_health_report(spark, f"{root}/audit", f"{root}/lake").first()


def test_chain_resumes_and_stays_in_sync(spark, small, scratch):
    outbox = read_table(spark, small, "outbox_tickets")
    half, folder, root = outbox.count() // 2, f"{scratch}/outbox", f"{scratch}/chain"
    run = lambda: run_chain(file_stream_reader(spark, outbox.schema).parquet(folder), root)

    assert _report(spark, root).audit_state == "NOT_STARTED"
    outbox.limit(half).write.parquet(folder)
    run()
    assert (_report(spark, root).confirmed, _report(spark, root).stored) == (half, half)
    run()  # nothing new: nothing is sent, counted or stored again
    outbox.limit(half).write.mode("append").parquet(folder)
    run()
    report = _report(spark, root)
    assert (report.confirmed, report.stored, report.status) == (2 * half, 2 * half, "IN_SYNC")
    stored = read_lake(spark, f"{root}/lake")[0].select(*TICKET_FIELDS)
    assert spark_rows(stored) == spark_rows(outbox.limit(half).union(outbox.limit(half)).select(*TICKET_FIELDS))
    assert spark.read.parquet(f"{root}/health").count() == 3
    assert spark.read.parquet(f"{root}/delivery_log").where("status <> 'confirmed'").count() == 0


def test_compaction_changes_no_row_and_leaves_ingestion_alone(spark, small, scratch):
    messages, topic, lake = read_table(spark, small, "ticket_messages"), f"{scratch}/a topic", f"{scratch}/a lake"
    ingest = lambda: await_drained(
        start_ingest(stream_topic_files(spark, topic, 1), lake, f"{scratch}/checkpoint", trigger=DRAIN)
    )
    messages.repartition(6).write.parquet(topic)
    ingest()
    before = spark_rows(read_lake(spark, lake)[0])

    # a compaction that broke off: its rows are there, the list of replaced files is not
    read_lake(spark, lake)[0].write.parquet(f"{lake}_compacted/0/rows")
    assert spark_rows(read_lake(spark, lake)[0]) == before

    assert compact_lake(spark, lake) == 6
    assert uncompacted_files(spark, lake) == [] and compact_lake(spark, lake) == 0
    assert spark_rows(read_lake(spark, lake)[0]) == before
    assert len(read_lake(spark, lake)[0].inputFiles()) == 1

    messages.repartition(2).write.mode("append").parquet(topic)
    ingest()
    assert count_lake(spark, lake)[0] == 2 * len(before)
    assert compact_lake(spark, lake) == 2
    again = read_lake(spark, lake)[0]
    assert again.schema == LAKE_SCHEMA and again.count() == 2 * len(before)


def test_small_target_gives_more_files(spark, small, scratch):
    lake = f"{scratch}/lake"
    read_table(spark, small, "lake_tickets").repartition(8).write.parquet(lake)
    compact_lake(spark, lake, target_bytes=20_000)
    assert 2 <= len(read_lake(spark, lake)[0].inputFiles()) < 8
