"""Reports over envelope rows: compaction, deduplication, offsets, partition
load, redeliveries and schema use.

Exact repeats of a row (same topic, partition and offset) are replays of one
stored message and count once.  Every report aggregates with partial
(map-side) aggregation before its shuffle, so a key or partition holding a
large share of the log is reduced where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventframes.functions.frames import frame_schema_id, is_framed, payload_text, strip_frame
from eventframes.functions.json import LENIENT_OPTIONS
from eventframes.model import ENVELOPE_COLUMNS
from eventframes.operators.sequence import block_bucket, previous_in_order

POSITION = ["topic", "partition", "offset"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per stored message: exact repeats of a position count once."""
    return log.dropDuplicates(POSITION)


def compact(log: DataFrame) -> DataFrame:
    """What log compaction keeps: per (topic, partition, key) the message
    with the largest offset, unless it is a tombstone.  Null keys drop."""
    latest = (
        log.filter(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max(F.struct("offset", "value", "timestamp", "timestampType")).alias("m"))
    )
    return latest.filter(F.col("m.value").isNotNull()).select(
        "key", "m.value", "topic", "partition", "m.offset", "m.timestamp", "m.timestampType"
    )


def dedup_messages(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: among messages with a key, equal topic, key
    and value bytes are one message, kept at its smallest (partition,
    offset).  Messages without a key are all kept, exact repeats once."""
    keyed = (
        log.filter(F.col("key").isNotNull())
        .groupBy("topic", "key", "value")
        .agg(F.min(F.struct("partition", "offset", "timestamp", "timestampType")).alias("m"))
        .select("key", "value", "topic", "m.partition", "m.offset", "m.timestamp", "m.timestampType")
    )
    unkeyed = distinct_messages(log.filter(F.col("key").isNull())).select(*ENVELOPE_COLUMNS)
    return keyed.unionByName(unkeyed)


def offset_gaps(log: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing and
    repeated offsets, and offsets stamped earlier than their predecessor."""
    per_offset = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("timestamp"))
    ordered = previous_in_order(per_offset, ["topic", "partition"], ["offset"], ["timestamp"], block_bucket("offset", block))
    return ordered.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("rows").alias("_rows"),
        F.count(F.when(F.col("timestamp") < F.col("prev_timestamp"), 1)).alias("out_of_order"),
    ).select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("_rows") - F.col("messages")).alias("repeated_rows"),
        "out_of_order",
    )


def partition_load(log: DataFrame) -> DataFrame:
    """How messages, bytes and time spread over each topic's partitions."""
    per = distinct_messages(log).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    # One row per topic partition from here on.
    w = Window.partitionBy("topic")
    return per.select(
        "*",
        (F.col("messages") / F.sum("messages").over(w)).alias("share"),
        (F.col("messages") / F.avg("messages").over(w)).alias("skew"),
    )


def redeliveries(log: DataFrame) -> DataFrame:
    """Keys that reached a topic more than once: copies, distinct values,
    offset range and the time between first and last copy."""
    d = distinct_messages(log.filter(F.col("key").isNotNull()))
    g = d.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("value") + F.max(F.when(F.col("value").isNull(), 1).otherwise(0))).alias("distinct_values"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max(F.unix_millis("timestamp")) - F.min(F.unix_millis("timestamp"))).alias("spread_ms"),
    )
    return g.filter(F.col("copies") > 1).select(
        "topic", F.hex("key").alias("key_hex"), "copies", F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "first_offset", "last_offset", "spread_ms",
    )


def frame_status(value: str = "value"):
    """tombstone, bad_frame or framed, by the value's header."""
    return (
        F.when(F.col(value).isNull(), F.lit("tombstone"))
        .when(~is_framed(value), F.lit("bad_frame"))
        .otherwise(F.lit("framed"))
    )


def _registry_status(joined_deleted):
    return (
        F.when(F.col("_fs") != "framed", F.col("_fs"))
        .when(joined_deleted.isNull(), F.lit("unknown"))
        .when(joined_deleted, F.lit("deleted"))
        .otherwise(F.lit("registered"))
    )


def schema_usage(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages per topic by header schema id and registry status.

    The log is first reduced to one row per (topic, schema id, frame
    status); only that small result meets the registry."""
    counts = (
        distinct_messages(log)
        .select("topic", frame_status().alias("_fs"), frame_schema_id("value").alias("schema_id"))
        .groupBy("topic", "_fs", "schema_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    reg = registry.select(F.col("schema_id").cast("bigint").alias("schema_id"), "subject", F.col("deleted").alias("_deleted"))
    j = counts.join(reg, "schema_id", "left")
    return j.select(
        "topic", "schema_id", _registry_status(F.col("_deleted")).alias("status"),
        F.when(F.col("_deleted").isNotNull(), F.col("subject")).alias("subject"), "messages",
    )


def live_subjects(registry: DataFrame) -> DataFrame:
    """Live subjects with their latest version (ties to the larger id)."""
    latest = registry.filter(~F.col("deleted")).groupBy("subject").agg(
        F.max(F.struct("version", "schema_id", "schema_type")).alias("m")
    )
    return latest.select("subject", "m.version", "m.schema_id", "m.schema_type")


def tag_schema(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Each message tagged with its header's schema id, registry status,
    subject and schema type; works on a stream (a stream-static join)."""
    reg = registry.select(
        F.col("schema_id").cast("bigint").alias("schema_id"), "subject", "schema_type", F.col("deleted").alias("_deleted")
    )
    tagged = log.select("topic", "partition", "offset", frame_status().alias("_fs"), frame_schema_id("value").alias("schema_id"))
    j = tagged.join(reg, "schema_id", "left")
    return j.select(
        "topic", "partition", "offset", "schema_id", _registry_status(F.col("_deleted")).alias("status"),
        "subject", "schema_type",
    )


def payload_field_census(log: DataFrame, declared: list[str]) -> DataFrame:
    """Top-level field names of JSON payloads, with how many distinct
    messages carry each, their time span, whether the contract declares the
    name, and whether it only differs from a declared name by case.

    Payloads are read as one JSON object of any values; unreadable payloads
    carry no names.  A message counts once per name however often the name
    repeats in it."""
    msgs = distinct_messages(log.select("topic", "partition", "offset", "timestamp", "value"))
    obj = F.from_json(payload_text(strip_frame("value")), "map<string,string>", LENIENT_OPTIONS)
    names = msgs.select("timestamp", F.array_distinct(F.map_keys(obj)).alias("names"))
    total = msgs.count()
    lowered = [d.lower() for d in declared]
    per = names.select("timestamp", F.explode("names").alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )
    return per.select(
        "field", "messages", (F.col("messages") / F.lit(total if total else None)).alias("share"),
        F.col("field").isin(*declared).alias("declared"),
        (~F.col("field").isin(*declared) & F.lower("field").isin(*lowered)).alias("case_mismatch"),
        "first_timestamp", "last_timestamp",
    )
