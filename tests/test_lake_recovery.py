"""Recovery of a lake against a comparison of its rows with those the topic calls for."""

from collections import defaultdict

import pytest

from frames import spark_rows
from streamledger.operators.enrich import ticket_etl
from streamledger.sources.lake import append_lake, read_lake
from streamledger.sources.tables import read_table
from streamledger.sources.topic import stream_topic_files
from streamledger.streaming.ingest import start_ingest
from streamledger.streaming.recovery import CONTENT, recover_lake
from streamledger.streaming.runner import DRAIN, await_drained


def _by_content(rows):
    found = defaultdict(list)
    for *content, at in rows:
        found[tuple(content)].append(at)
    return found


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lake_is_brought_to_the_topic(spark, scratch, folder, request):
    tables = request.getfixturevalue(folder)
    topic, lake = f"{scratch}/topic", f"{scratch}/lake"
    messages, before = read_table(spark, tables, "ticket_messages"), read_table(spark, tables, "lake_tickets")
    messages.write.parquet(topic)
    append_lake(before, lake)
    found = recover_lake(stream_topic_files(spark, topic), lake)

    stored, wanted = _by_content(spark_rows(before, [*CONTENT, "last_processed_at"])), _by_content(spark_rows(ticket_etl(messages), [*CONTENT, "last_processed_at"]))
    kept = sorted(((c, at) for c, times in stored.items() for at in sorted(times)[: len(wanted.get(c, []))]), key=str)
    recovered = spark.read.parquet(found.rows)
    assert sorted(((tuple(c), at) for *c, at in spark_rows(recovered.where("not added"), [*CONTENT, "last_processed_at"])), key=str) == kept
    assert spark_rows(recovered, CONTENT) == spark_rows(ticket_etl(messages), CONTENT)
    # what is kept and what is set aside make up the old lake
    parts = recovered.where("not added").drop("added").unionByName(spark.read.parquet(found.surplus))
    assert spark_rows(parts) == spark_rows(before)
    after = spark_rows(read_lake(spark, lake)[0])
    assert after == spark_rows(recovered.drop("added"))

    # ingestion goes on from the new checkpoint, and from no other
    ingest = lambda checkpoint: await_drained(start_ingest(stream_topic_files(spark, topic), lake, checkpoint, trigger=DRAIN))
    ingest(found.checkpoint)
    assert spark_rows(read_lake(spark, lake)[0]) == after
    with pytest.raises(RuntimeError):
        ingest(f"{scratch}/another")
    messages.limit(30).write.mode("append").parquet(topic)
    ingest(found.checkpoint)
    later = spark_rows(read_lake(spark, lake)[0])
    assert len(later) == len(after) + 30

    again = recover_lake(stream_topic_files(spark, topic), lake)
    assert spark_rows(read_lake(spark, lake)[0]) == later and spark.read.parquet(again.surplus).isEmpty()
