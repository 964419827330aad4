"""Copy good readings from one topic to another format or key layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventframes.functions.avro import field_fits
from eventframes.functions.frames import add_frame
from eventframes.functions.json import encode_json
from eventframes.model import AVRO_KEY_SCHEMA_ID, AVRO_TOPIC, AVRO_VALUE_SCHEMA_ID, ENVELOPE_COLUMNS, JSON_TOPIC, JSON_VALUE_SCHEMA_ID, SENSOR_READING, AvroField
from eventframes.operators.codecs import encode_avro_key, encode_avro_value
from eventframes.operators.log_reports import distinct_messages
from eventframes.plans.ingest import decode_all

_FLOAT = AvroField("sensor_reading", "float")


def good_messages(log: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of ``topic`` that decode to complete readings."""
    d = decode_all(distinct_messages(log.filter(F.col("topic") == topic)), with_key=True)
    return d.filter(F.col("reason").isNull())


def json_to_avro(log: DataFrame, value_schema_id: int = AVRO_VALUE_SCHEMA_ID, key_schema_id: int = AVRO_KEY_SCHEMA_ID) -> DataFrame:
    """Good JSON readings re-encoded as Avro key and value.

    One row per good message with ``reason`` null and the new ``topic,
    key, value``, or as it came in ``source`` with the reason it is rejected (no event time, no key,
    or a finite reading beyond the 32-bit float range) and null key and
    value."""
    g = good_messages(log, JSON_TOPIC).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.struct(*ENVELOPE_COLUMNS).alias("source"), "key_text", "event.*"
    )
    reason = (
        F.when(F.col("event_timestamp").isNull(), F.lit("no_event_time"))
        .when(F.col("key_text").isNull(), F.lit("no_key"))
        .when(~field_fits(_FLOAT, F.col("sensor_reading")), F.lit("reading_out_of_range"))
    )
    g = g.withColumn("reason", reason)
    enc = encode_avro_value(g, SENSOR_READING, value_schema_id, "value",
                            sources={"event_timestamp": F.unix_millis("event_timestamp")})
    enc = encode_avro_key(enc, F.col("key_text"), key_schema_id, "key")
    ok = F.col("reason").isNull()
    return enc.select(
        "source_partition", "source_offset", "source", "reason",
        F.when(ok, F.lit(AVRO_TOPIC)).alias("topic"), F.when(ok, F.col("key")).alias("key"), F.when(ok, F.col("value")).alias("value"),
    )


def avro_to_json(log: DataFrame, value_schema_id: int = JSON_VALUE_SCHEMA_ID) -> DataFrame:
    """Good Avro readings re-encoded as framed JSON, event time as integer
    epoch milliseconds, the key as its text."""
    g = good_messages(log, AVRO_TOPIC)
    record = F.struct(
        F.col("event.sensor_id").alias("sensor_id"),
        F.col("event.sensor_type").alias("sensor_type"),
        F.col("event.sensor_reading").alias("sensor_reading"),
        F.unix_millis("event.event_timestamp").alias("event_timestamp"),
    )
    return g.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(JSON_TOPIC).alias("topic"),
        F.col("key_text").cast("binary").alias("key"),
        add_frame(encode_json(record), value_schema_id).alias("value"),
    )


def rekey_by_sensor(log: DataFrame, source_topic: str, target_topic: str, partitions: int) -> DataFrame:
    """Good readings keyed by the decimal text of their sensor id, with the
    target partition a hash of the key, so one sensor's messages share a
    partition.  Rows come out hash-partitioned by target partition and, in
    each, sorted by source position, which keeps each sensor's order."""
    g = good_messages(log, source_topic)
    key = F.col("event.sensor_id").cast("string").cast("binary")
    out = g.select(
        F.col("event.sensor_id").alias("sensor_id"),
        F.lit(target_topic).alias("topic"),
        key.alias("key"),
        "value",
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.col("partition").alias("_src_partition"),
        F.col("offset").alias("_src_offset"),
    )
    return out.repartition(partitions, "partition").sortWithinPartitions("partition", "_src_partition", "_src_offset")
