"""Publishing: check records against a topic's contract, key them, encode
and frame them, and append them to the topic.

A producer client handles one record at a time; here a whole table is checked
with column predicates, encoded with column expressions and appended in one
write, so a failed job adds nothing to a topic folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.functions.frames import add_frame
from eventframes.functions.keys import random_key
from eventframes.model import AVRO_KEY_SCHEMA_ID, AVRO_VALUE_SCHEMA_ID, JSON_VALUE_SCHEMA_ID, SENSOR_READING, EventType
from eventframes.operators.codecs import check_format, encode_avro_key, encode_avro_value, encode_json_value
from eventframes.operators.contracts import check_avro, check_json, record_json_labels
from eventframes.sources.topics import read_written_topic, write_topic


class ContractViolation(RuntimeError):
    """Raised when records break their contract and no reject sink is named."""


def label_records(records: DataFrame, fmt: str, event_type: EventType = SENSOR_READING) -> DataFrame:
    """Add ``violations`` and ``valid`` under the contract of the format."""
    if check_format(fmt) == "json":
        return record_json_labels(records, event_type.contract())
    return check_avro(records, event_type.avro_value_schema)


def encode_messages(labelled: DataFrame, fmt: str, topic: str, event_type: EventType = SENSOR_READING,
                    value_schema_id: int | None = None, key_schema_id: int = AVRO_KEY_SCHEMA_ID,
                    key: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Keyed, framed messages for the valid records: ``topic, key, value``.

    ``key`` defaults to a fresh UUID per record; pass a stable key (see
    :func:`eventframes.functions.keys.stable_key`) when a resend must keep
    its key."""
    keep = keep or []
    key_text = key if key is not None else random_key()
    valid = labelled.filter(F.col("valid")).withColumn("_key_text", key_text)
    fields = event_type.field_names
    if fmt == "json":
        sid = value_schema_id if value_schema_id is not None else JSON_VALUE_SCHEMA_ID
        return valid.select(
            *keep,
            F.lit(topic).alias("topic"),
            F.col("_key_text").cast("binary").alias("key"),
            encode_json_value([F.col(f) for f in fields], sid).alias("value"),
        )
    sid = value_schema_id if value_schema_id is not None else AVRO_VALUE_SCHEMA_ID
    enc = encode_avro_value(valid, event_type, sid, "value")
    enc = encode_avro_key(enc, F.col("_key_text"), key_schema_id, "key")
    return enc.select(*keep, F.lit(topic).alias("topic"), "key", "value")


def publish(spark: SparkSession, records: DataFrame, fmt: str, topic: str, folder: str,
            reject_folder: str | None = None, event_type: EventType = SENSOR_READING,
            value_schema_id: int | None = None, key: Column | None = None) -> DataFrame:
    """Check, key, encode and append records to ``topic`` in ``folder``.

    Records breaking the contract go with their violations to
    ``reject_folder``; without one, any violation fails the job before a
    message is written.  Returns the messages added."""
    check_format(fmt)
    labelled = label_records(records, fmt, event_type)
    rejects = labelled.filter(~F.col("valid"))
    if reject_folder is None:
        if not rejects.isEmpty():
            raise ContractViolation(f"records break the {fmt} contract of {topic} and no reject sink is named")
    else:
        rejects.write.mode("append").parquet(reject_folder)
    messages = encode_messages(labelled, fmt, topic, event_type, value_schema_id, key=key)
    run_id = uuid.uuid4().hex
    write_topic(messages, folder, run_id=run_id)
    added = read_written_topic(spark, folder, run_id)
    return added.filter(F.col("topic") == topic).select("topic", "key", "value")


def publish_raw_json(raw: DataFrame, body: str, topic: str, contract: dict,
                     schema_id: int = JSON_VALUE_SCHEMA_ID) -> DataFrame:
    """Device bodies checked against the JSON contract: valid ones become
    framed messages carrying the body bytes unchanged, with a fresh key;
    returns all rows with ``violations`` and ``valid`` plus ``topic``,
    ``key`` and ``value`` (null for invalid rows)."""
    checked = check_json(raw, body, contract)
    return checked.select(
        "*",
        F.lit(topic).alias("topic"),
        F.when(F.col("valid"), random_key().cast("binary")).alias("key"),
        F.when(F.col("valid"), add_frame(F.col(body).cast("binary"), schema_id)).alias("value"),
    )
