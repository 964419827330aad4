"""Codec, contract, publish and transcode jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventframes.functions.avro import decode_avro, encode_avro
from eventframes.functions.frames import add_frame, frame_schema_id, payload_text, strip_frame
from eventframes.functions.keys import stable_key
from eventframes.functions.text import TYPE_NORMALIZE_SQL, normalize_type
from eventframes.functions.time import is_finite
from eventframes.jobs.common import prepare, read_log, stream_to_parquet, table, write_and_read
from eventframes.model import (
    AVRO_KEY_SCHEMA_ID, AVRO_TOPIC, AVRO_VALUE_SCHEMA_ID, FLOAT32_MAX, GATEWAY_RECEIPT, JSON_TOPIC, JSON_VALUE_SCHEMA_ID, READING_UPGRADE,
    READING_VERSIONS, RECEIPT_SCHEMA_ID, RECEIPT_TOPIC, SENSOR_READING,
)
from eventframes.operators.codecs import (
    avro_typed, decode_versions, encode_avro_key, encode_avro_value, encode_json_value, json_text_fields, json_typed,
)
from eventframes.operators.contracts import check_avro, check_json, record_json_labels
from eventframes.plans import publish as pub
from eventframes.plans import transcode
from eventframes.session import work_dir
from eventframes.sources.topics import WRITTEN_TOPIC_SCHEMA, read_written_topic, write_topic

# The reader schema of the JSON consumer: three fields, all read as text.
JSON_TEXT_READER = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("sensor_id", "sensor_type", "sensor_reading")]
)
RECORD_FIELDS = ["sensor_id", "sensor_type", "sensor_reading", "event_timestamp"]


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payloads of the JSON topic read as text fields."""
    log = read_log(spark, data_dir, JSON_TOPIC).select("partition", "offset", "value")
    d = json_text_fields(log, payload_text(strip_frame("value")), JSON_TEXT_READER, "e")
    return d.select("partition", "offset", "e.*")


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare Avro records of the Avro topic decoded; event time stays epoch ms."""
    log = read_log(spark, data_dir, AVRO_TOPIC).select("partition", "offset", "value")
    d = decode_avro(log, strip_frame("value"), SENSOR_READING.avro_value_schema, "e")
    return d.select("partition", "offset", "e.*")


def json_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw device body labelled against the reading contract."""
    raw = table(spark, data_dir, "raw_payloads").select("payload_id", "body")
    return check_json(raw, "body", SENSOR_READING.contract()).select("payload_id", "valid", "violations")


def avro_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor record labelled with why Avro could not hold it."""
    recs = table(spark, data_dir, "sensor_readings")
    return check_avro(recs, SENSOR_READING.avro_value_schema).select("reading_id", "valid", "violations")


def json_encode(spark: SparkSession, data_dir: str, schema_id: int = JSON_VALUE_SCHEMA_ID) -> DataFrame:
    """Every sensor record as a framed JSON value, unchecked."""
    recs = table(spark, data_dir, "sensor_readings")
    return recs.select("reading_id", encode_json_value([F.col(c) for c in RECORD_FIELDS], schema_id).alias("value"))


def avro_encode(spark: SparkSession, data_dir: str, schema_id: int = AVRO_VALUE_SCHEMA_ID) -> DataFrame:
    """Every sensor record as a framed Avro value, null when Avro cannot hold it."""
    recs = table(spark, data_dir, "sensor_readings")
    return encode_avro_value(recs, SENSOR_READING, schema_id, "value").select("reading_id", "value")


def avro_key_encode(spark: SparkSession, data_dir: str, schema_id: int = AVRO_KEY_SCHEMA_ID) -> DataFrame:
    """Keys sent to the Avro topic, wrapped as Avro records and framed."""
    sent = table(spark, data_dir, "send_log").filter(F.col("topic") == AVRO_TOPIC).select("key", "attempt")
    return encode_avro_key(sent, F.col("key"), schema_id, "encoded").select("key", "attempt", "encoded")


def stable_message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A key per record derived from its reading id, the same on every run."""
    recs = table(spark, data_dir, "sensor_readings")
    return recs.select("reading_id", stable_key("reading_id").alias("key"))


def codec_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode records both contracts accept in both formats, decode them with
    the ingest rules, and count those that do not come back unchanged."""
    recs = table(spark, data_dir, "sensor_readings").select("reading_id", *RECORD_FIELDS)
    j = record_json_labels(recs, SENSOR_READING.contract(), "jv").withColumnRenamed("valid", "jok")
    both = check_avro(j, SENSOR_READING.avro_value_schema, "av").filter(F.col("jok") & F.col("valid"))
    both = both.select(*RECORD_FIELDS)
    jenc = both.select("*", encode_json_value([F.col(c) for c in RECORD_FIELDS], JSON_VALUE_SCHEMA_ID).alias("value"))
    jdec = json_typed(jenc, payload_text(strip_frame("value")), SENSOR_READING, "d")
    aenc = encode_avro_value(both, SENSOR_READING, AVRO_VALUE_SCHEMA_ID, "value")
    adec = avro_typed(aenc, strip_frame("value"), SENSOR_READING, "d")

    def mismatches(df: DataFrame, fmt: str, reading) -> DataFrame:
        same = (
            F.col("d.sensor_id").eqNullSafe(F.col("sensor_id"))
            & F.col("d.sensor_type").eqNullSafe(F.col("sensor_type"))
            & F.col("d.sensor_reading").eqNullSafe(reading)
            & F.unix_millis("d.event_timestamp").eqNullSafe(F.col("event_timestamp"))
        )
        return df.agg(F.count(F.lit(1)).alias("records"), F.count(F.when(~same, 1)).alias("mismatches")).select(
            F.lit(fmt).alias("format"), "records", "mismatches"
        )

    f32 = F.col("sensor_reading").cast("float").cast("double")
    return mismatches(jdec, "json", F.col("sensor_reading")).unionByName(mismatches(adec, "avro", f32))


def avro_narrowing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision lost when readings are narrowed to 32-bit floats, per type."""
    recs = table(spark, data_dir, "sensor_readings").dropDuplicates()
    x = F.col("sensor_reading")
    inside = recs.filter(is_finite(x) & (F.abs(x) <= FLOAT32_MAX))
    f = x.cast("float").cast("double")
    err = F.abs(f - x)
    return inside.groupBy(normalize_type("sensor_type").alias("type")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(f != x, 1)).alias("changed"),
        F.max(err).alias("max_abs_error"),
        F.max(F.when(x != 0, err / F.abs(x))).alias("max_rel_error"),
    )


def _publish_job(spark: SparkSession, data_dir: str, fmt: str, topic: str, name: str) -> DataFrame:
    prepare(spark)
    run = work_dir(spark, name)
    recs = table(spark, data_dir, "sensor_readings").select(*RECORD_FIELDS)
    return pub.publish(spark, recs, fmt, topic, f"{run}/topics", reject_folder=f"{run}/rejects")


def json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check records against the JSON contract, key, frame and append them to
    the JSON topic; failing records go to a reject folder."""
    return _publish_job(spark, data_dir, "json", JSON_TOPIC, "json_publish")


def avro_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check records against the Avro schema, key, encode and append them to
    the Avro topic; failing records go to a reject folder."""
    return _publish_job(spark, data_dir, "avro", AVRO_TOPIC, "avro_publish")


def raw_payload_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid device bodies framed onto the JSON topic; invalid ones to a
    quarantine table with their violations."""
    prepare(spark)
    run = work_dir(spark, "raw_payload_publish")
    raw = table(spark, data_dir, "raw_payloads")
    checked = pub.publish_raw_json(raw, "body", JSON_TOPIC, SENSOR_READING.contract())
    # Staged once, so the fresh keys are drawn once and both outputs agree.
    staged = write_and_read(checked, f"{run}/checked")
    quarantine = staged.filter(~F.col("valid")).select("payload_id", "received_at", "source", "body", "violations")
    quarantine.write.parquet(f"{run}/quarantine")
    valid = staged.filter(F.col("valid"))
    write_topic(valid.select("topic", "key", "value"), f"{run}/topics")
    return valid.select("payload_id", "topic", "key", "value")


def json_to_avro_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good JSON readings copied to the Avro format; the rest rejected."""
    prepare(spark)
    run = work_dir(spark, "json_to_avro")
    # Accepted and rejected rows come from one decoding; keep it for the two
    # writes (a lost cached block is recomputed).
    t = transcode.json_to_avro(read_log(spark, data_dir)).persist()
    t.filter(F.col("reason").isNotNull()).select("source.*", "reason").write.parquet(f"{run}/rejects")
    accepted = t.filter(F.col("reason").isNull()).select("source_partition", "source_offset", "topic", "key", "value")
    staged = write_and_read(accepted, f"{run}/staged")
    t.unpersist()
    write_topic(staged, f"{run}/topics")
    return staged


def avro_to_json_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good Avro readings copied to framed JSON for JSON-only consumers."""
    prepare(spark)
    run = work_dir(spark, "avro_to_json")
    staged = write_and_read(transcode.avro_to_json(read_log(spark, data_dir)), f"{run}/staged")
    write_topic(staged, f"{run}/topics")
    return staged


def rekey_by_sensor(spark: SparkSession, data_dir: str, source_topic: str = JSON_TOPIC,
                    target_topic: str = "readings_by_sensor", partitions: int = 8) -> DataFrame:
    """Good readings republished keyed by sensor id, one sensor per partition."""
    prepare(spark)
    run = work_dir(spark, "rekey_by_sensor")
    out = transcode.rekey_by_sensor(read_log(spark, data_dir), source_topic, target_topic, partitions)
    write_topic(out, f"{run}/topics")
    return read_written_topic(spark, f"{run}/topics").select(
        F.col("key").cast("string").cast("int").alias("sensor_id"), "topic", "key", "value", "partition"
    )


# What some of the jobs above return, stated in DuckDB SQL over the input
# tables; the tests compare each job with its statement.
AVRO_CONTRACT_SQL = """
SELECT reading_id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT reading_id, list_sort(list_filter([
    CASE WHEN event_timestamp IS NULL THEN 'event_timestamp:required' END,
    CASE WHEN sensor_id IS NULL THEN 'sensor_id:required' END,
    CASE WHEN sensor_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'sensor_id:range' END,
    CASE WHEN sensor_reading IS NULL THEN 'sensor_reading:required' END,
    CASE WHEN isfinite(sensor_reading) AND abs(sensor_reading) > 3.4028234663852886e38 THEN 'sensor_reading:range' END,
    CASE WHEN sensor_type IS NULL THEN 'sensor_type:required' END], lambda x: x IS NOT NULL)) AS v
  FROM sensor_readings)
"""

STABLE_KEY_SQL = """
SELECT reading_id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS key
FROM (SELECT reading_id, md5(reading_id::VARCHAR) AS h FROM sensor_readings)
"""

AVRO_KEY_SQL = """
SELECT key, attempt, unhex('0000000002' || lpad(upper(printf('%x', 2 * octet_length(encode(key)))), 2, '0') || hex(encode(key))) AS encoded
FROM send_log WHERE topic = 'readings_avro'
"""

NARROWING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings
           WHERE isfinite(sensor_reading) AND abs(sensor_reading) <= 3.4028234663852886e38)
SELECT {TYPE_NORMALIZE_SQL} AS type,
  count(*) AS readings,
  count(*) FILTER (WHERE sensor_reading::FLOAT::DOUBLE <> sensor_reading) AS changed,
  max(abs(sensor_reading::FLOAT::DOUBLE - sensor_reading)) AS max_abs_error,
  max(abs(sensor_reading::FLOAT::DOUBLE - sensor_reading) / abs(sensor_reading)) FILTER (WHERE sensor_reading <> 0) AS max_rel_error
FROM r GROUP BY 1
"""


def avro_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sensor records to one topic under both versions of their Avro
    schema, and read all messages as the newer one.

    A message's key is the record's id, so both versions of a record go to
    one partition.  A record that a version can't hold is not sent under it."""
    folder = f"{work_dir(spark, 'schema_upgrade')}/topic"
    records = table(spark, data_dir, "sensor_readings").withColumn("revision", F.lit(2))
    for schema_id, schema in READING_VERSIONS.items():
        encoded = encode_avro(records, schema, "payload").filter("payload is not null")
        write_topic(encoded.select(
            F.lit(AVRO_TOPIC).alias("topic"), F.col("reading_id").cast("string").cast("binary").alias("key"),
            add_frame("payload", schema_id).alias("value"),
        ), folder)
    read = decode_versions(read_written_topic(spark, folder), READING_VERSIONS, READING_UPGRADE)
    return read.select(
        F.col("key").cast("string").cast("bigint").alias("reading_id"), frame_schema_id("value").alias("schema_id"),
        *[f"event.{name}" for name in (*RECORD_FIELDS, "revision")])


def gateway_receipt_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what gateways received as events of a type of their own, and
    read the topic back as a stream of typed rows.

    Receipts without a source or a body are written to a reject sink."""
    run = work_dir(spark, "gateway_receipts")
    received = table(spark, data_dir, "raw_payloads").withColumn("received_at", F.unix_millis("received_at"))
    pub.publish(spark, received, "avro", RECEIPT_TOPIC, f"{run}/topics", f"{run}/rejects", GATEWAY_RECEIPT, RECEIPT_SCHEMA_ID)
    stream = spark.readStream.schema(WRITTEN_TOPIC_SCHEMA).parquet(f"{run}/topics")
    typed = avro_typed(stream, strip_frame("value"), GATEWAY_RECEIPT, "event").select("event.*", "topic", "key", "value")
    return stream_to_parquet(spark, typed, "receipts").select("payload_id", "topic", "key", "value")
