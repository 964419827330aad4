"""Follow topics until stopped, landing every message as a typed reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventframes.model import SENSOR_READING
from eventframes.operators.codecs import decode_messages
from eventframes.plans.ingest import READING_FORMATS
from eventframes.sources.topics import TopicSource, read_topic
from eventframes.streaming.sinks import start_append


def typed_messages(stream: DataFrame) -> DataFrame:
    """One flat typed row per message, decoded by its topic's format."""
    decoded = decode_messages(stream, READING_FORMATS, SENSOR_READING, "event")
    return decoded.select("topic", "partition", "offset", "event.*")


def follow_topics(spark: SparkSession, source: TopicSource, path: str | None, checkpoint: str, trigger: str | dict = "10 seconds",
                  fmt: str = "parquet", sink_options: dict | None = None) -> StreamingQuery:
    """Start landing the messages of both topics, from their earliest offsets
    or from where ``checkpoint`` left off, until the query is stopped.

    ``trigger`` is the time between micro-batches, or as in
    :func:`eventframes.streaming.sinks.start_append`.  Sinks that take
    messages, such as Kafka, get each reading as JSON in ``value``."""
    rows = typed_messages(read_topic(spark, source, list(READING_FORMATS), stream=True))
    if fmt == "kafka":
        rows = rows.select(F.to_json(F.struct("*")).alias("value"))
    if isinstance(trigger, str) and trigger not in ("availableNow", "once"):
        trigger = {"processingTime": trigger}
    return start_append(rows, path, checkpoint, trigger=trigger, fmt=fmt, options=sink_options)
