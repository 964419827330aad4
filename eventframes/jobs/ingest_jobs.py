"""Ingest jobs: from the message log to typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframes.jobs.common import classified_messages, log_source, prepare, read_back, read_log, readings, stream_to_parquet, write_and_read
from eventframes.model import AVRO_TOPIC, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, JSON_TOPIC
from eventframes.model import SENSOR_READING
from eventframes.operators.codecs import decode_messages
from eventframes.plans.follow import follow_topics, typed_messages
from eventframes.plans.ingest import READING_FORMATS, decode_all, ingest
from eventframes.session import work_dir
from eventframes.sources.topics import TopicSource, read_topic
from eventframes.streaming.sinks import run_to_end, start_append

READING_COLUMNS = ["partition", "offset", "sensor_id", "sensor_type", "sensor_reading", "event_timestamp"]


def json_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the JSON topic from its first offset and append one flat typed
    reading per message to a Parquet folder with a checkpoint."""
    stream = read_log(spark, data_dir, JSON_TOPIC, stream=True)
    return stream_to_parquet(spark, ingest(stream, "json"), "json_ingest").select(*READING_COLUMNS)


def avro_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the Avro topic from its first offset and append one flat typed
    reading per message to a Parquet folder with a checkpoint."""
    stream = read_log(spark, data_dir, AVRO_TOPIC, stream=True)
    return stream_to_parquet(spark, ingest(stream, "avro"), "avro_ingest").select(*READING_COLUMNS)


def _land(df: DataFrame, folder: str) -> None:
    df.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(folder)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC) -> DataFrame:
    """Deliver a topic in three arrivals, run the ingest to completion after
    each (the query stops in between), then once more with nothing new, all
    with one checkpoint and one sink; the sink ends with each message once."""
    prepare(spark)
    fmt = "json" if topic == JSON_TOPIC else "avro"
    run = work_dir(spark, "ingest_resume")
    landing, sink, checkpoint = f"{run}/landing", f"{run}/sink", f"{run}/checkpoint"
    log = read_log(spark, data_dir, topic)
    # Cut points in (partition, offset) order, taken from the data itself.
    mid_partition = log.agg(F.percentile_approx("partition", 0.5)).first()[0]
    upper = log.filter(F.col("partition") >= mid_partition)
    mid_offset = upper.agg(F.percentile_approx("offset", 0.5)).first()[0]
    arrivals = [
        log.filter(F.col("partition") < mid_partition),
        upper.filter(F.col("offset") < mid_offset),
        upper.filter(F.col("offset") >= mid_offset),
        None,
    ]
    _land(log.limit(0), landing)
    src = TopicSource(path=landing)
    rows = None
    for batch in arrivals:
        if batch is not None:
            _land(batch, landing)
        stream = read_topic(spark, src, topic, stream=True)
        rows = ingest(stream, fmt, keep=("topic", "partition", "offset"))
        run_to_end(start_append(rows, sink, checkpoint))
    return read_back(spark, rows.schema, sink).select("topic", *READING_COLUMNS)


def backfill_then_follow(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC) -> DataFrame:
    """Ingest a topic's history in one batch run, record where it ended in
    each partition, then follow the topic as a stream from those offsets.

    Both runs write into one sink, each run into its own ``run=`` folder,
    so a replayed micro-batch overwrites its own output rather than adding
    to it.  On Kafka the recorded ends become the stream's
    ``startingOffsets`` (see :func:`sources.topics.starting_offsets`); a
    topic folder has no offsets index, so the stream filters on the ends
    instead."""
    prepare(spark)
    fmt = "json" if topic == JSON_TOPIC else "avro"
    run = work_dir(spark, "backfill_follow")
    landing, sink, checkpoint, ends_path = f"{run}/landing", f"{run}/sink", f"{run}/checkpoint", f"{run}/ends"
    log = read_log(spark, data_dir, topic)
    cut = log.agg(F.percentile_approx("offset", 0.5)).first()[0]
    _land(log.filter(F.col("offset") < cut), landing)
    # Batch: the history as it stands now.
    history = read_back(spark, ENVELOPE_SCHEMA, landing)
    ingest(history, fmt, keep=("partition", "offset")).write.parquet(f"{sink}/run=backfill")
    history.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset")).write.parquet(ends_path)
    # Later arrivals land in the same topic folder.
    _land(log.filter(F.col("offset") >= cut), landing)
    ends = read_back(spark, "topic string, partition int, end_offset bigint", ends_path)
    stream = read_topic(spark, TopicSource(path=landing), topic, stream=True)
    after = stream.join(ends, ["topic", "partition"], "left").filter(
        F.col("end_offset").isNull() | (F.col("offset") > F.col("end_offset"))
    )
    rows = ingest(after, fmt, keep=("partition", "offset"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/run=stream-{batch_id:09d}")

    q = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)
    return read_back(spark, rows.schema, sink).select(*READING_COLUMNS)


def live_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow both topics in one running job, stopped here once every stored
    message has been written."""
    prepare(spark)
    run = work_dir(spark, "live_ingest")
    source = log_source(spark, data_dir)
    query = follow_topics(spark, source, f"{run}/out", f"{run}/checkpoint", "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    schema = typed_messages(read_topic(spark, source)).schema
    return read_back(spark, schema, f"{run}/out").select("topic", *READING_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort every distinct message of both topics into typed readings or a
    dead-letter folder with its envelope and the first reason it fails."""
    log = read_log(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])
    # Both sinks come from one decoding; a lost cached block is recomputed.
    d = decode_all(log).persist()
    run = work_dir(spark, "quarantine")
    good = d.filter(F.col("reason").isNull()).select("topic", "partition", "offset", "event.*")
    dead = d.filter(F.col("reason").isNotNull()).select(*ENVELOPE_COLUMNS, "reason")
    good_rows = write_and_read(good, f"{run}/readings")
    dead_rows = write_and_read(dead, f"{run}/dead_letter")
    d.unpersist()
    readings = good_rows.select("topic", "partition", "offset", F.lit(None).cast("string").alias("reason"))
    letters = dead_rows.select("topic", "partition", "offset", "reason")
    return readings.unionByName(letters)


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-lettered messages per topic and reason, with their time span and
    share of the topic's distinct messages."""
    d = classified_messages(spark, data_dir).select("topic", "reason", "timestamp")
    per = d.groupBy("topic", "reason").agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    # One row per topic and reason from here on; the window sums them.
    total = F.sum("messages").over(Window.partitionBy("topic"))
    return per.select("*", (F.col("messages") / total).alias("share")).filter(F.col("reason").isNotNull()).select(
        "topic", "reason", "messages", "first_timestamp", "last_timestamp", "share"
    )


def readings_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed reading per delivered sent message, written as a table
    keyed by topic and key.  The table is rewritten whole from the log, so a
    rerun over the same log leaves it unchanged."""
    run = work_dir(spark, "readings_exactly_once")
    # Partitioned by topic and sorted by key inside each file, so a lookup by
    # key reads only the row groups whose key range holds it.
    rows = readings(spark, data_dir).sortWithinPartitions("topic", "key")
    written = write_and_read(rows, run, partition_by=["topic"])
    return written.select(
        "topic", "key", "reading_id", "partition", "offset", "sensor_id", "sensor_type", "sensor_reading", "event_timestamp"
    )


def readings_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of both topics in one table partitioned by topic and
    event date, appended by a stream."""
    stream = read_log(spark, data_dir, [JSON_TOPIC, AVRO_TOPIC], stream=True)
    decoded = decode_messages(stream, READING_FORMATS, SENSOR_READING, "event")
    rows = decoded.select("topic", "partition", "offset", "event.*").withColumn("event_date", F.to_date("event_timestamp"))
    out = stream_to_parquet(spark, rows, "readings_archive", partition_by=["topic", "event_date"])
    return out.select("topic", "event_date", *READING_COLUMNS)
