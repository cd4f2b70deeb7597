"""Sources and sinks: the topic (Kafka or envelope files), the Parquet lake, audit documents
and named tables."""
