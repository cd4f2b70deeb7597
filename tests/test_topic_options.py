"""Kafka settings of the topic source and sink (no broker is reachable from the tests)."""

from streamledger.sources.topic import CONSUMER_OPTIONS, ENVELOPE_COLUMNS, PRODUCER_OPTIONS


def test_consumer_starts_at_earliest_with_backoff():
    assert CONSUMER_OPTIONS == {
        "startingOffsets": "earliest",
        "kafka.reconnect.backoff.ms": "1000",
        "kafka.reconnect.backoff.max.ms": "10000",
    }


def test_producer_delivery_settings():
    assert PRODUCER_OPTIONS == {
        "kafka.acks": "all",
        "kafka.retries": "1000000",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
    }


def test_envelope_matches_the_kafka_source_rows():
    assert ENVELOPE_COLUMNS == ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def test_missing_kafka_connector_is_reported_clearly(spark):
    import pytest

    from streamledger.sources.topic import read_topic

    try:
        df = read_topic(spark, "localhost:9", "client_tickets")
    except RuntimeError as exc:
        assert "spark-sql-kafka" in str(exc)
    else:
        pytest.skip(f"a Kafka connector is installed: {df}")


def test_envelope_archive_reads_back(spark, small, scratch):
    from streamledger.sources.topic import read_topic_files

    m = spark.read.parquet(f"{small}/ticket_messages.parquet")
    m.write.parquet(f"{scratch}/archive")
    back = read_topic_files(spark, f"{scratch}/archive")
    assert tuple(back.columns) == ENVELOPE_COLUMNS and back.count() == m.count()


def test_streaming_kafka_sink_reports_missing_connector(spark, scratch):
    import pytest

    from streamledger.sources.topic import stream_to_topic, stream_topic_files

    src = stream_topic_files(spark, scratch)
    try:
        q = stream_to_topic(src, "localhost:9", "client_tickets", f"{scratch}/ck")
    except RuntimeError as exc:
        assert "spark-sql-kafka" in str(exc)
    else:
        q.stop()
        pytest.skip("a Kafka connector is installed")
