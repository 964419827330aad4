"""Sources and sinks: topics (Kafka or Parquet folders) and input tables."""
