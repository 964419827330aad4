"""Topics: read, follow, slice, dump and append to a message log.

A topic lives either in Kafka or in a Parquet folder holding envelope rows
(``key, value, topic, partition, offset, timestamp, timestampType``).  The
folder form is what tests and offline replays use; the Kafka form passes
its options straight to Spark's Kafka source and sink, which need the
spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.functions.frames import frame_schema_id, payload_text, strip_frame
from eventframes.model import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from eventframes.sources.tables import is_folder


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages are read from.

    ``path`` is a Parquet folder of envelope rows, or a single file when
    ``file_glob`` names it inside its folder (a streaming source reads
    folders only).  ``kafka`` holds Kafka source options instead, such as
    ``kafka.bootstrap.servers``; topics are then subscribed by name."""

    path: str | None = None
    file_glob: str | None = None
    kafka: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @staticmethod
    def stored(spark: SparkSession, path: str) -> "TopicSource":
        """The log stored at ``path``: one Parquet file, or a folder of them."""
        if is_folder(spark, path):
            return TopicSource(path=path)
        folder, _, name = path.rpartition("/")
        return TopicSource(path=folder or ".", file_glob=name)


def _kafka_reader(reader, src: TopicSource, topics, starting):
    opts = dict(src.kafka)
    if topics:
        opts.setdefault("subscribe", ",".join(topics))
    opts.setdefault("startingOffsets", starting)
    return reader.format("kafka").options(**opts).load()


def read_topic(
    spark: SparkSession,
    src: TopicSource,
    topics: list[str] | str | None = None,
    stream: bool = False,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Envelope rows of the given topics (all topics when None), in batch or
    as a stream that replays from the earliest offset and then follows."""
    if isinstance(topics, str):
        topics = [topics]
    reader = spark.readStream if stream else spark.read
    if src.kafka:
        df = _kafka_reader(reader, src, topics, starting_offsets)
    else:
        reader = reader.schema(ENVELOPE_SCHEMA)
        path = src.path
        if src.file_glob and stream:
            reader = reader.option("pathGlobFilter", src.file_glob)
        elif src.file_glob:
            path = f"{path}/{src.file_glob}"
        if stream and src.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(src.max_files_per_trigger))
        df = reader.parquet(path)
    df = df.select(*ENVELOPE_COLUMNS)
    if topics and not src.kafka:
        df = df.filter(F.col("topic").isin(topics))
    return df


def starting_offsets(ends: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON that resumes after recorded end offsets.

    ``ends`` holds ``topic, partition, end_offset`` (the last offset already
    processed), one row per topic partition; it is collected, which is
    bounded by the partition count.  Partitions missing from ``ends`` start
    from the earliest offset (-2)."""
    import json

    spec: dict[str, dict[str, int]] = {}
    for row in ends.select("topic", "partition", "end_offset").collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["end_offset"]) + 1
    return json.dumps(spec, sort_keys=True)


def offset_slice(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Rows whose offset lies in ``[start_offset, end_offset)`` in every
    partition; a filter on a stored column, so Parquet pushes it down."""
    return df.filter((F.col("offset") >= start_offset) & (F.col("offset") < end_offset))


def time_slice(df: DataFrame, t_start, t_end) -> DataFrame:
    """Replay from ``t_start`` to ``t_end`` by message timestamp, per partition.

    Like a time-index lookup in Kafka: start is the first offset whose
    timestamp is at or after ``t_start``, end the first at or after
    ``t_end`` (past the last offset if none), and every row between the
    two is returned whatever its own timestamp.  The bounds are one small
    aggregate per (topic, partition), joined back without a shuffle of the
    log when the bounds are broadcast."""
    ts = F.col("timestamp")
    start_t = F.lit(t_start).cast("timestamp")
    end_t = F.lit(t_end).cast("timestamp")
    bounds = df.groupBy("topic", "partition").agg(
        F.min(F.when(ts >= start_t, F.col("offset"))).alias("_start"),
        F.min(F.when(ts >= end_t, F.col("offset"))).alias("_end"),
    ).filter(F.col("_start").isNotNull())
    joined = df.join(bounds, ["topic", "partition"])
    keep = (F.col("offset") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("offset") < F.col("_end")))
    return joined.filter(keep).select(*ENVELOPE_COLUMNS)


def dump_topic(df: DataFrame, json_payload: bool) -> DataFrame:
    """Messages with key and value bytes made readable: upper-case hex, the
    header's schema id and, for a JSON topic, the payload as text."""
    text: Column = payload_text(strip_frame("value")) if json_payload else F.lit(None).cast("string")
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.hex("key").alias("key_hex"),
        F.hex("value").alias("value_hex"),
        frame_schema_id("value").alias("schema_id"),
        text.alias("payload_text"),
    )


def write_topic(df: DataFrame, folder: str | None = None, kafka: dict | None = None, run_id: str | None = None) -> None:
    """Append messages (``topic, key, value`` and optionally ``partition``)
    and return once every one is stored.

    A Parquet folder is partitioned by topic, and a write becomes visible
    only when its job commits, so a failed job adds nothing.  ``run_id``, if
    given, is stored with each message in column ``publish_run``, so the
    messages of one write can be found again.  Kafka's sink is
    at-least-once: a retried task may add a message twice, which the
    delivery reports count as copies."""
    cols = ["topic", "key", "value"] + (["partition"] if "partition" in df.columns else [])
    out = df.select(*cols)
    if kafka:
        out.write.format("kafka").options(**kafka).save()
        return
    if folder is None:
        raise ValueError("write_topic needs a folder or Kafka options")
    if run_id is not None:
        out = out.withColumn("publish_run", F.lit(run_id))
    out.write.mode("append").partitionBy("topic").parquet(folder)


# Columns of a folder written by write_topic; topic comes from the folder names.
WRITTEN_TOPIC_SCHEMA = "key binary, value binary, partition int, publish_run string, topic string"


def read_written_topic(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Read back a folder written by :func:`write_topic`; with ``run_id``,
    only the messages of that write.  The schema is declared, so a write of
    no messages reads back as an empty table."""
    df = spark.read.schema(WRITTEN_TOPIC_SCHEMA).option("basePath", folder).parquet(folder)
    return df.filter(F.col("publish_run") == run_id) if run_id is not None else df
