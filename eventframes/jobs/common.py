"""Shared wiring for jobs: tables, the message log as a topic, run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventframes.plans.ingest import decode_all, exactly_once
from eventframes.session import checkpoint_root, use_utc, work_dir
from eventframes.sources import tables
from eventframes.sources.topics import TopicSource, read_topic
from eventframes.streaming.sinks import run_to_end, start_append

LOG_TABLE = "topic_messages"
# Columns of the exactly-once readings that the reports read.
READING_COLS = ["topic", "key", "partition", "offset", "sensor_id", "sensor_type", "sensor_reading", "event_timestamp"]


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on (UTC time)."""
    use_utc(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` from ``data_dir``."""
    prepare(spark)
    return tables.load(spark, data_dir, name)


def log_source(spark: SparkSession, data_dir: str) -> TopicSource:
    """The stored message log as a topic source a stream can follow."""
    return TopicSource.stored(spark, tables.table_path(data_dir, LOG_TABLE))


def read_log(spark: SparkSession, data_dir: str, topics=None, stream: bool = False) -> DataFrame:
    """The message log, optionally only some topics."""
    prepare(spark)
    return read_topic(spark, log_source(spark, data_dir), topics, stream=stream)


def read_back(spark: SparkSession, schema, path: str) -> DataFrame:
    """Rows written to ``path``, read with the schema they were written with,
    so an empty result reads back as an empty table rather than failing
    schema inference."""
    return spark.read.schema(schema).parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return what was written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, df.schema, path).select(*df.columns)


def stream_to_parquet(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Run a streaming DataFrame to the end of its input into a Parquet
    folder with a checkpoint, and return the folder's rows."""
    run = work_dir(spark, name)
    q = start_append(df, f"{run}/out", f"{run}/checkpoint", partition_by=partition_by)
    run_to_end(q)
    return read_back(spark, df.schema, f"{run}/out").select(*df.columns)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exactly-once readings as a lazy plan, for the reports built on them."""
    return exactly_once(read_log(spark, data_dir), table(spark, data_dir, "send_log"))


def checkpointed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exactly-once readings computed once and checkpointed to the shared
    checkpoint folder, for reports that read them more than once."""
    checkpoint_root(spark)
    return readings(spark, data_dir).checkpoint()


def classified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages of the log with their quarantine reason."""
    log = read_log(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])
    return decode_all(log)


def readings_stream(spark: SparkSession, data_dir: str, records_per_file: int = 1_000_000,
                    files_per_trigger: int = 64) -> DataFrame:
    """The exactly-once readings written as a table, then followed as a
    stream that takes at most ``files_per_trigger`` files per micro-batch.

    Files are cut at ``records_per_file`` rows as they are written, without
    a shuffle, so the number of micro-batches grows with the data."""
    prepare(spark)
    path = work_dir(spark, "readings_table")
    r = readings(spark, data_dir).select(*READING_COLS)
    r.write.option("maxRecordsPerFile", records_per_file).parquet(path)
    return spark.readStream.schema(r.schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
