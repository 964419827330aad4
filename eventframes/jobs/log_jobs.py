"""Reports and replays over the message log itself."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventframes.functions.frames import frame_magic, frame_schema_id, is_framed, strip_frame
from eventframes.jobs.common import prepare, read_log, stream_to_parquet, table
from eventframes.model import ENVELOPE_COLUMNS, JSON_TOPIC, SENSOR_READING
from eventframes.operators import log_reports
from eventframes.session import work_dir
from eventframes.sources.topics import dump_topic, offset_slice, read_written_topic, time_slice, write_topic


def frame_header_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message value split into registry header and payload."""
    log = read_log(spark, data_dir)
    return log.select(
        "topic", "partition", "offset",
        frame_magic("value").alias("magic"),
        is_framed("value").alias("framed"),
        frame_schema_id("value").alias("schema_id"),
        strip_frame("value").alias("payload"),
    )


def topic_stream_scan(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC) -> DataFrame:
    """Replay one topic from its earliest offset as a stream of envelope rows."""
    return stream_to_parquet(spark, read_log(spark, data_dir, topic, stream=True), "topic_scan").select(*ENVELOPE_COLUMNS)


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole log, micro-batch by micro-batch, to a Parquet folder."""
    return stream_to_parquet(spark, read_log(spark, data_dir, stream=True), "append_sink").select(*ENVELOPE_COLUMNS)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append keyed messages to a topic folder; return what was added."""
    prepare(spark)
    folder = work_dir(spark, "topic_publish")
    msgs = read_log(spark, data_dir).select("topic", "key", "value")
    run_id = uuid.uuid4().hex
    write_topic(msgs, folder, run_id=run_id)
    return read_written_topic(spark, folder, run_id).select("topic", "key", "value")


def topic_dump(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC) -> DataFrame:
    """Every message of one topic with readable key and value."""
    return dump_topic(read_log(spark, data_dir, topic), json_payload=topic == JSON_TOPIC)


def topic_offset_range_read(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC,
                            start_offset: int = 100, end_offset: int = 300) -> DataFrame:
    """A batch replay of offsets [start, end) in every partition of a topic."""
    return offset_slice(read_log(spark, data_dir, topic), start_offset, end_offset)


def topic_time_range_read(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC,
                          t_start: str = "2024-03-05 00:00:00", t_end: str = "2024-03-08 00:00:00") -> DataFrame:
    """A replay between two points in time, located by message timestamp."""
    return time_slice(read_log(spark, data_dir, topic), t_start, t_end)


def compacted_topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """What log compaction would keep of each topic: the latest message per key,
    tombstones deleting their key."""
    return log_reports.compact(read_log(spark, data_dir))


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without redelivered copies and replayed rows, keeping the first
    copy of each message."""
    return log_reports.dedup_messages(read_log(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing and repeated offsets, and
    messages stamped earlier than their predecessor."""
    return log_reports.offset_gaps(read_log(spark, data_dir))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How messages, bytes and time spread over the partitions of each topic."""
    return log_reports.partition_load(read_log(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that reached a topic more than once, with copy counts and the time
    between first and last copy."""
    return log_reports.redeliveries(read_log(spark, data_dir))


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic by header schema id and registry status."""
    return log_reports.schema_usage(read_log(spark, data_dir), table(spark, data_dir, "registry_schemas"))


def registry_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live registry subjects with their latest version and schema id."""
    return log_reports.live_subjects(table(spark, data_dir, "registry_schemas"))


def payload_field_census(spark: SparkSession, data_dir: str, topic: str = JSON_TOPIC) -> DataFrame:
    """Field names found in a JSON topic's payloads against the names the
    reading contract declares, to spot producers adding, renaming or
    re-casing fields."""
    declared = list(SENSOR_READING.contract().get("properties", {}))
    return log_reports.payload_field_census(read_log(spark, data_dir, topic), declared)


def message_schema_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each message of a stream with the subject its header names."""
    stream = read_log(spark, data_dir, stream=True)
    tagged = log_reports.tag_schema(stream, table(spark, data_dir, "registry_schemas"))
    return stream_to_parquet(spark, tagged, "schema_lookup")


# What some of the jobs above return, stated in DuckDB SQL over the input
# tables; the tests compare each job with its statement.
FRAME_HEADER_SQL = """
SELECT topic, "partition", "offset",
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
       ELSE ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic,
  CASE WHEN value IS NULL THEN NULL
       ELSE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' END AS framed,
  CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
       THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
  CASE WHEN value IS NULL THEN NULL ELSE unhex(substr(hex(value), 11)) END AS payload
FROM topic_messages
"""

SCHEMA_USAGE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages),
s AS (
  SELECT topic,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN octet_length(value) < 5 OR substr(hex(value), 1, 2) <> '00' THEN 'bad_frame' END AS fs,
    CASE WHEN value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
         THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id
  FROM m)
SELECT s.topic, s.schema_id,
  CASE WHEN fs IS NOT NULL THEN fs WHEN r.schema_id IS NULL THEN 'unknown'
       WHEN r.deleted THEN 'deleted' ELSE 'registered' END AS status,
  CASE WHEN fs IS NULL THEN r.subject END AS subject,
  count(*) AS messages
FROM s LEFT JOIN registry_schemas r ON s.schema_id = r.schema_id
GROUP BY ALL
"""

REGISTRY_SUBJECTS_SQL = """
SELECT subject, arg_max(version, (version, schema_id)) AS version,
       arg_max(schema_id, (version, schema_id)) AS schema_id,
       arg_max(schema_type, (version, schema_id)) AS schema_type
FROM registry_schemas WHERE NOT deleted GROUP BY subject
"""

PARTITION_LOAD_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
p AS (
  SELECT topic, "partition", count(*) AS messages,
    coalesce(sum(octet_length(key)), 0) AS key_bytes, coalesce(sum(octet_length(value)), 0) AS value_bytes,
    count(*) FILTER (WHERE key IS NULL) AS null_keys,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
  FROM m GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share,
       messages / avg(messages) OVER (PARTITION BY topic) AS skew
FROM p
"""

OFFSET_GAP_SQL = """
WITH d AS (SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS ts
           FROM topic_messages GROUP BY ALL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
  max("offset") - min("offset") + 1 - count(*) AS missing, sum(n) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE ts < prev) AS out_of_order
FROM l GROUP BY ALL
"""

REDELIVERY_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE key IS NOT NULL)
SELECT topic, hex(key) AS key_hex, count(*) AS copies,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
  min("offset") AS first_offset, max("offset") AS last_offset,
  epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS spread_ms
FROM m GROUP BY topic, key HAVING count(*) > 1
"""

COMPACTED_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM topic_messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

MESSAGE_DEDUP_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn
      FROM m WHERE key IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM m WHERE key IS NULL
"""

OFFSET_RANGE_SQL = """
SELECT * FROM topic_messages WHERE topic = 'readings_json' AND "offset" >= 100 AND "offset" < 300
"""

TIME_RANGE_SQL = """
WITH b AS (
  SELECT "partition",
    min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-05 00:00:00+00') AS s,
    min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-08 00:00:00+00') AS e
  FROM topic_messages WHERE topic = 'readings_json' GROUP BY ALL)
SELECT m.* FROM topic_messages m JOIN b USING ("partition")
WHERE m.topic = 'readings_json' AND b.s IS NOT NULL AND m."offset" >= b.s AND (b.e IS NULL OR m."offset" < b.e)
"""

TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_messages WHERE topic = 'readings_json'
"""

APPEND_SINK_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM topic_messages
"""

TOPIC_PUBLISH_SQL = """
SELECT topic, key, value FROM topic_messages
"""

SCHEMA_LOOKUP_SQL = """
WITH s AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN octet_length(value) < 5 OR substr(hex(value), 1, 2) <> '00' THEN 'bad_frame' END AS fs,
    CASE WHEN value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
         THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id
  FROM topic_messages)
SELECT s.topic, s."partition", s."offset", s.schema_id,
  CASE WHEN fs IS NOT NULL THEN fs WHEN r.schema_id IS NULL THEN 'unknown'
       WHEN r.deleted THEN 'deleted' ELSE 'registered' END AS status,
  r.subject, r.schema_type
FROM s LEFT JOIN registry_schemas r ON s.schema_id = r.schema_id
"""
