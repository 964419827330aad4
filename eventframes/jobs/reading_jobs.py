"""Reports on readings, source records and device bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.functions.text import TYPE_NORMALIZE_SQL
from eventframes.jobs.common import checkpointed_readings, classified_messages, prepare, read_log, readings, table, write_and_read
from eventframes.model import SENSOR_READING
from eventframes.operators import delivery, readings as ops
from eventframes.operators.contracts import check_json
from eventframes.operators.log_reports import dedup_messages, distinct_messages
from eventframes.plans.ingest import decode_all
from eventframes.session import work_dir


def sensor_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sensor type spelling with its normalized form and frequency."""
    return ops.vocabulary(table(spark, data_dir, "sensor_readings"))


def type_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose records report more than one normalized type."""
    return ops.type_conflicts(table(spark, data_dir, "sensor_readings"))


def event_time_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with several readings stamped at the same millisecond."""
    return ops.time_collisions(table(spark, data_dir, "sensor_readings"))


def reading_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, non-finite values, mean, spread and range of delivered readings
    per topic and type."""
    return ops.stats_by_type(readings(spark, data_dir))


def reading_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered finite readings per type in bins of width five."""
    return ops.histogram(readings(spark, data_dir))


def top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors that delivered the most readings."""
    return ops.top_sensors(readings(spark, data_dir))


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with at least 1% of the messages of both topics."""
    log = read_log(spark, data_dir)
    decoded = decode_all(log).select("topic", "partition", "offset", F.col("event.sensor_id").alias("sensor_id"))
    return ops.heavy_sensors(distinct_messages(decoded))


def approx_distinct_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting sensors per hour, estimated with HyperLogLog."""
    return ops.distinct_sensors_hourly(readings(spark, data_dir))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of finite readings per type."""
    return ops.reading_quantiles(readings(spark, data_dir))


def daily_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's daily mean and its change from the previous reporting day."""
    return ops.daily_drift(readings(spark, data_dir))


def sensor_hourly_gapfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor on an hourly grid, the last hourly mean carried over silent hours."""
    return ops.hourly_gapfill(checkpointed_readings(spark, data_dir))


def reading_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-type mean and spread, store the model as a table, and flag
    readings beyond four standard deviations."""
    prepare(spark)
    r = checkpointed_readings(spark, data_dir)
    model_path = work_dir(spark, "zscore_model")
    model = write_and_read(ops.type_model(r), model_path)
    return ops.zscore_anomalies(r, model)


def rolling_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from the mean of the same sensor's previous twenty readings."""
    return ops.rolling_anomalies(checkpointed_readings(spark, data_dir))


def robust_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's typical reading after repeatedly dropping readings beyond
    three standard deviations."""
    return ops.robust_baseline(readings(spark, data_dir))


def silent_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than an hour between two readings of a sensor."""
    return ops.silent_gaps(checkpointed_readings(spark, data_dir))


def raw_payload_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device bodies received more than once collapsed to their first receipt."""
    return ops.payload_dedup(table(spark, data_dir, "raw_payloads"))


def _checked_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = table(spark, data_dir, "raw_payloads")
    return check_json(raw, "body", SENSOR_READING.contract())


def gateway_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway: bodies, contract breaks and repeated bodies."""
    return ops.gateway_quality(_checked_payloads(spark, data_dir))


def contract_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    # Counting the stored table reads Parquet footers only.
    """Device bodies per contract violation label."""
    total = table(spark, data_dir, "raw_payloads").count()
    return ops.violation_summary(_checked_payloads(spark, data_dir), total)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sent key: whether it arrived, how many copies, and where the first copy sits."""
    return delivery.delivery_report(table(spark, data_dir, "send_log"), read_log(spark, data_dir))


def daily_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, dead messages, redeliveries and lost sends per topic and day
    beside the usual traffic, so that a bad day stands out."""
    log, sent = read_log(spark, data_dir), table(spark, data_dir, "send_log")
    return delivery.daily_health(classified_messages(spark, data_dir), dedup_messages(log), sent, delivery.delivery_report(sent, log))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: keys sent, retried, lost and duplicated, and foreign messages."""
    return delivery.delivery_summary(table(spark, data_dir, "send_log"), read_log(spark, data_dir))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source reading and topic: attempts, copies, and whether what arrived
    equals what was sent."""
    return delivery.publish_reconciliation(
        table(spark, data_dir, "sensor_readings"), table(spark, data_dir, "send_log"), read_log(spark, data_dir)
    )


def sensor_delivery_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, sent readings (per topic) against those that arrived as a
    good message, to find sensors whose messages get lost."""
    return delivery.sensor_delivery_loss(
        table(spark, data_dir, "sensor_readings"), table(spark, data_dir, "send_log"), readings(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings by the delay between creation and message time."""
    return delivery.late_arrivals(readings(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of that delay per topic."""
    return delivery.latency_quantiles(readings(spark, data_dir))


# What some of the jobs above return, stated in DuckDB SQL over the input
# tables; the tests compare each job with its statement.
_NORM = TYPE_NORMALIZE_SQL

VOCABULARY_SQL = f"""
SELECT sensor_type, {_NORM} AS normalized, count(*) AS rows, count(DISTINCT sensor_id) AS sensors,
       length(sensor_type) AS chars
FROM sensor_readings GROUP BY sensor_type
"""

TYPE_CONFLICT_SQL = f"""
WITH t AS (SELECT sensor_id, {_NORM} AS type, count(*) AS n FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND sensor_type IS NOT NULL GROUP BY ALL)
SELECT sensor_id, list_sort(list(type)) AS types, sum(n) AS rows, arg_min(type, (-n, type)) AS dominant
FROM t GROUP BY sensor_id HAVING count(*) >= 2
"""

TIME_COLLISIONS_SQL = """
SELECT sensor_id, event_timestamp, count(DISTINCT reading_id) AS readings,
       count(DISTINCT CASE WHEN isnan(sensor_reading) THEN 'NaN'::DOUBLE ELSE sensor_reading END) AS distinct_values
FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT reading_id) > 1
"""

PAYLOAD_DEDUP_SQL = """
SELECT arg_min(payload_id, (received_at, payload_id)) AS payload_id, min(received_at) AS received_at,
       arg_min([source], (received_at, payload_id, source IS NULL, source))[1] AS source, count(*) AS receipts, max(received_at) AS last_received_at
FROM raw_payloads WHERE body IS NOT NULL GROUP BY body
UNION ALL
SELECT payload_id, received_at, source, 1, received_at FROM raw_payloads WHERE body IS NULL
"""

DELIVERY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key FROM topic_messages),
k AS (
  SELECT topic, "partition", "offset",
    CASE WHEN topic = 'readings_json' THEN try(decode(key))
         WHEN topic = 'readings_avro' AND octet_length(key) >= 6 AND substr(hex(key), 1, 2) = '00'
              AND ('0x' || substr(hex(key), 11, 2))::INTEGER < 128
              AND ('0x' || substr(hex(key), 11, 2))::INTEGER % 2 = 0
              AND octet_length(key) >= 6 + ('0x' || substr(hex(key), 11, 2))::INTEGER // 2
         THEN try(decode(unhex(substr(hex(key), 13, ('0x' || substr(hex(key), 11, 2))::INTEGER))))
    END AS key_text
  FROM m),
c AS (SELECT topic, key_text AS key, count(*) AS copies, min(("partition", "offset")) AS first
      FROM k WHERE key_text IS NOT NULL GROUP BY ALL),
s AS (SELECT topic, key, count(*) AS attempts FROM send_log GROUP BY ALL)
SELECT s.topic, s.key, attempts, coalesce(copies, 0) > 0 AS delivered, coalesce(copies, 0) AS copies,
       first[1]::INTEGER AS "partition", first[2]::BIGINT AS "offset"
FROM s LEFT JOIN c USING (topic, key)
"""
