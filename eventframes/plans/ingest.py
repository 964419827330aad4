"""From a topic's envelope rows to flat, typed, timestamped readings.

``ingest`` is stateless and narrow: one output row per message, no shuffle,
so a streaming run and a batch run over the same messages give the same
rows.  ``classify`` names why a message cannot become a complete reading,
and ``exactly_once`` keeps one reading per delivered message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventframes.functions.frames import frame_schema_id, is_framed, payload_text, strip_frame
from eventframes.model import AVRO_TOPIC, JSON_TOPIC, SENSOR_READING, VALUE_SCHEMA_ID, EventType
from eventframes.operators.codecs import avro_typed, check_format, decode_messages, json_typed, message_key_text, observe_decoded

READING_FORMATS = {JSON_TOPIC: "json", AVRO_TOPIC: "avro"}


def flatten(df: DataFrame, struct_col: str, keep_struct: bool = False) -> DataFrame:
    """Lift a struct's fields to top-level columns, optionally keeping the struct."""
    others = [F.col(f"`{c}`") for c in df.columns if c != struct_col]
    kept = [F.col(struct_col)] if keep_struct else []
    return df.select(*others, *kept, f"{struct_col}.*")


def ingest(envelope: DataFrame, fmt: str, event_type: EventType = SENSOR_READING,
           keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One flat typed row per message of a single-format topic.

    The payload is the value without its five header bytes, unchecked; a
    null or short value, or a payload that cannot be read, gives null
    fields.  ``keep`` names the envelope columns carried along."""
    check_format(fmt)
    payload = strip_frame("value")
    base = envelope.select(*keep, "value")
    if fmt == "json":
        decoded = json_typed(base, payload_text(payload), event_type, "_event").drop("value")
    else:
        decoded = avro_typed(base, payload, event_type, "_event").drop("value")
    return flatten(observe_decoded(decoded, "_event", f"ingest_{fmt}"), "_event")


def _expected_id(formats: dict[str, str], schema_ids: dict[str, int]) -> Column:
    c = F.lit(None).cast("bigint")
    for topic in formats:
        if topic in schema_ids:
            c = F.when(F.col("topic") == topic, F.lit(schema_ids[topic]).cast("bigint")).otherwise(c)
    return c


def classify(df: DataFrame, event_type: EventType = SENSOR_READING, formats: dict[str, str] | None = None,
             schema_ids: dict[str, int] | None = None, event: str = "event") -> DataFrame:
    """Add ``reason``, the first reason a decoded message is not a complete
    reading: tombstone, bad_frame, wrong_schema (the header id is not the
    topic's value schema), undecodable (all fields null) or incomplete (a
    field other than the event time is null); null for a good message.
    Expects the struct ``event`` that :func:`decode_all` adds."""
    formats = formats or READING_FORMATS
    schema_ids = schema_ids or VALUE_SCHEMA_ID
    names = event_type.field_names
    all_null = F.lit(True)
    for n in names:
        all_null = all_null & F.col(f"{event}.{n}").isNull()
    incomplete = F.lit(False)
    for n in names:
        if n != event_type.time_field:
            incomplete = incomplete | F.col(f"{event}.{n}").isNull()
    expected = _expected_id(formats, schema_ids)
    sid = frame_schema_id("value")
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~is_framed("value"), F.lit("bad_frame"))
        .when(expected.isNull() | (sid != expected), F.lit("wrong_schema"))
        .when(all_null, F.lit("undecodable"))
        .when(incomplete, F.lit("incomplete"))
    )
    return df.withColumn("reason", reason)


def decode_all(log: DataFrame, event_type: EventType = SENSOR_READING, formats: dict[str, str] | None = None,
               with_key: bool = False) -> DataFrame:
    """Every message of the log decoded under its topic's rules, with its
    ``reason`` and, on request, its ``key_text``; one pass, no shuffle."""
    formats = formats or READING_FORMATS
    d = decode_messages(log, formats, event_type, "event")
    if with_key:
        d = message_key_text(d, formats, "key_text")
    return classify(d, event_type, formats)


def exactly_once(log: DataFrame, send_log: DataFrame, event_type: EventType = SENSOR_READING,
                 formats: dict[str, str] | None = None) -> DataFrame:
    """One typed reading per delivered message, free of redeliveries.

    Good messages are grouped by (topic, key text); the copy with the
    smallest (partition, offset) gives fields and position.  The minimum is
    taken with partial aggregation, so a key delivered many times is
    reduced on the map side before the shuffle.  The sender's reading id
    comes from ``send_log`` aggregated to one row per (topic, key); both
    sides are then hash-partitioned on the same keys, so the join adds no
    further exchange.  ``message_timestamp`` is the kept copy's create time."""
    names = event_type.field_names
    good = (
        decode_all(log, event_type, formats, with_key=True)
        .filter(F.col("reason").isNull() & F.col("key_text").isNotNull())
        .select("topic", "key_text", F.struct("partition", "offset", "timestamp", *[F.col(f"event.{n}").alias(n) for n in names]).alias("m"))
    )
    first = good.groupBy("topic", F.col("key_text").alias("key")).agg(F.min("m").alias("m"))
    sent = send_log.groupBy("topic", "key").agg(F.min("reading_id").alias("reading_id"))
    joined = first.join(sent, ["topic", "key"], "left")
    return joined.select("topic", "key", "reading_id", "m.partition", "m.offset", *[f"m.{n}" for n in names],
                         F.col("m.timestamp").alias("message_timestamp"))
