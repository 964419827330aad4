"""Delivery: what was sent against what reached the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventframes.model import AVRO_TOPIC
from eventframes.operators.codecs import message_key_text
from eventframes.operators.log_reports import distinct_messages
from eventframes.plans.ingest import READING_FORMATS, decode_all

LAG_BUCKETS = [
    ("negative", None, 0),
    ("under_1s", 0, 1_000),
    ("1s_to_1m", 1_000, 60_000),
    ("1m_to_1h", 60_000, 3_600_000),
    ("1h_to_1d", 3_600_000, 86_400_000),
    ("1d_or_more", 86_400_000, None),
]


def keyed_messages(log: DataFrame, formats: dict[str, str] | None = None) -> DataFrame:
    """Distinct messages with the text of their key."""
    msgs = distinct_messages(log.select("topic", "partition", "offset", "key"))
    return message_key_text(msgs, formats or READING_FORMATS, "key_text").select("topic", "partition", "offset", "key_text")


def delivery_report(sent: DataFrame, log: DataFrame) -> DataFrame:
    """Per sent (topic, key): attempts, copies in the log, whether it
    arrived and where its first copy sits."""
    attempts = sent.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("attempts"))
    # Copies share their key bytes, so each distinct key is decoded once.
    copied = distinct_messages(log.select("topic", "partition", "offset", "key")).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("partition", "offset")).alias("least"))
    named = message_key_text(copied, READING_FORMATS, "key_text").filter(F.col("key_text").isNotNull())
    arrived = named.groupBy("topic", F.col("key_text").alias("key")).agg(F.sum("n").alias("copies"), F.min("least").alias("first"))
    j = attempts.join(arrived, ["topic", "key"], "left")
    copies = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    return j.select("topic", "key", "attempts", (copies > 0).alias("delivered"), copies.alias("copies"),
                    "first.partition", "first.offset")


def daily_health(classified: DataFrame, kept: DataFrame, sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per topic and UTC day: messages, dead ones, redeliveries, sent and lost
    keys, and the usual traffic, the mean of the seven days before it that
    have a row.

    ``classified`` holds distinct messages with a quarantine reason, ``kept``
    those that are no copies, and ``delivered`` the delivery report of
    ``sent``.  Everything is counted per day before it meets."""
    names = ("messages", "dead", "kept", "sent", "lost")

    def per_day(df: DataFrame, at: str, **counts) -> DataFrame:
        sums = [counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in names]
        return df.groupBy("topic", F.to_date(at).alias("day")).agg(*sums)

    one = F.count(F.lit(1))
    keys = sent.groupBy("topic", "key").agg(F.min("sent_at").alias("sent_at")).join(delivered.select("topic", "key", "delivered"), ["topic", "key"])
    days = (
        per_day(classified, "timestamp", messages=one, dead=F.count("reason"))
        .unionByName(per_day(kept, "timestamp", kept=one))
        .unionByName(per_day(keys, "sent_at", sent=one, lost=F.count(F.when(~F.col("delivered"), 1))))
        .groupBy("topic", "day").agg(*[F.sum(name).alias(name) for name in names])
    )
    before = Window.partitionBy("topic").orderBy("day").rowsBetween(-7, -1)
    return days.select("topic", "day", "messages", "dead", (F.col("messages") - F.col("kept")).alias("redelivered"), "sent", "lost",
                       F.avg("messages").over(before).alias("usual"))


def delivery_summary(sent: DataFrame, log: DataFrame) -> DataFrame:
    """Per topic: keys sent, retried, lost, duplicated, and foreign messages
    (no key text, or a key never sent to that topic).

    The log is deduplicated and grouped by key text once; a full outer join
    with the sent keys then carries both the per-key facts and the foreign
    messages into one aggregation per topic."""
    attempts = sent.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("attempts"))
    arrived = keyed_messages(log).groupBy("topic", "key_text").agg(F.count(F.lit(1)).alias("copies"))
    j = arrived.alias("a").join(
        attempts.alias("s"), (F.col("a.topic") == F.col("s.topic")) & (F.col("a.key_text") == F.col("s.key")), "full_outer"
    )
    was_sent = F.col("s.attempts").isNotNull()
    g = j.groupBy(F.coalesce(F.col("s.topic"), F.col("a.topic")).alias("topic")).agg(
        F.count(F.when(was_sent, 1)).alias("keys"),
        F.count(F.when(was_sent & (F.col("s.attempts") > 1), 1)).alias("retried"),
        F.count(F.when(was_sent & F.col("a.copies").isNull(), 1)).alias("lost"),
        F.count(F.when(was_sent & (F.col("a.copies") > 1), 1)).alias("duplicated"),
        F.coalesce(F.sum(F.when(~was_sent, F.col("a.copies"))), F.lit(0)).cast("bigint").alias("foreign_messages"),
    )
    return g.filter(F.col("keys") > 0)


def publish_reconciliation(records: DataFrame, sent: DataFrame, log: DataFrame) -> DataFrame:
    """Per source reading and topic: attempts, copies that arrived and whether
    every copy decodes back to the source values."""
    source = records.groupBy("reading_id").agg(
        F.first(F.struct("sensor_id", "sensor_type", "sensor_reading", "event_timestamp")).alias("src")
    )
    attempts = sent.groupBy("reading_id", "topic").agg(F.count(F.lit(1)).alias("attempts"))
    sent_keys = sent.select("topic", F.col("key").alias("key_text"), "reading_id").distinct()
    decoded = decode_all(distinct_messages(log), with_key=True).select(
        "topic", "partition", "offset", "key_text", "event"
    )
    copies = decoded.join(sent_keys, ["topic", "key_text"]).join(source, "reading_id", "left")
    reading = F.when(F.col("topic") == AVRO_TOPIC, F.col("src.sensor_reading").cast("float").cast("double")).otherwise(
        F.col("src.sensor_reading")
    )
    match = (
        F.col("event.sensor_id").eqNullSafe(F.col("src.sensor_id"))
        & F.col("event.sensor_type").eqNullSafe(F.col("src.sensor_type"))
        & F.unix_millis("event.event_timestamp").eqNullSafe(F.col("src.event_timestamp"))
        & F.col("event.sensor_reading").eqNullSafe(reading)
    )
    per = copies.groupBy("reading_id", "topic").agg(
        F.count(F.lit(1)).alias("copies"), F.min(match.cast("int")).alias("_all")
    )
    sent_rows = attempts.join(per, ["reading_id", "topic"], "left").select(
        "reading_id", "topic", "attempts",
        F.coalesce(F.col("copies"), F.lit(0)).cast("bigint").alias("copies"),
        (F.coalesce(F.col("copies"), F.lit(0)) > 0).alias("delivered"),
        (F.col("_all") == 1).alias("content_match"),
    )
    never = records.select("reading_id").distinct().join(sent.select("reading_id").distinct(), "reading_id", "left_anti")
    unsent = never.select(
        "reading_id", F.lit(None).cast("string").alias("topic"), F.lit(0).cast("bigint").alias("attempts"),
        F.lit(0).cast("bigint").alias("copies"), F.lit(False).alias("delivered"), F.lit(None).cast("boolean").alias("content_match"),
    )
    return sent_rows.unionByName(unsent)


def with_lag(readings: DataFrame) -> DataFrame:
    """Readings with ``lag_ms``: message create time minus event time."""
    r = readings.filter(F.col("event_timestamp").isNotNull())
    return r.withColumn("lag_ms", F.unix_millis("message_timestamp") - F.unix_millis("event_timestamp"))


def lag_bucket(lag):
    """The lateness bucket of a lag in milliseconds; lower bounds are inclusive."""
    c = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag < hi)
        c = F.when(cond, F.lit(name)) if c is None else c.when(cond, F.lit(name))
    return c


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Readings per topic and lateness bucket, with the largest lag in each."""
    r = with_lag(readings)
    return r.groupBy("topic", lag_bucket(F.col("lag_ms")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag_ms").alias("max_lag_ms")
    )


def latency_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per topic; the rank error is at most
    1/accuracy of the topic's rows."""
    r = with_lag(readings)
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return r.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms")
    ).select("topic", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max_lag_ms")


def sensor_delivery_loss(records: DataFrame, sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per sensor: distinct readings sent, how many arrived as at least one
    good message, and the share lost.

    ``delivered`` holds exactly-once readings with their source
    ``reading_id``.  Readings are matched by id per topic, then counted per
    sensor with map-side partial aggregation, so a sensor holding a large
    share of the readings is reduced before the shuffle."""
    sensors = records.groupBy("reading_id").agg(F.first("sensor_id", ignorenulls=True).alias("sensor_id"))
    sent_ids = sent.select("topic", "reading_id").distinct()
    arrived = delivered.filter(F.col("reading_id").isNotNull()).select("topic", "reading_id").distinct().withColumn("_ok", F.lit(1))
    per = sent_ids.join(arrived, ["topic", "reading_id"], "left").join(sensors, "reading_id", "left")
    g = per.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("sent"), F.count("_ok").alias("delivered")
    )
    return g.select("sensor_id", "sent", "delivered", (F.col("sent") - F.col("delivered")).alias("lost"),
                    ((F.col("sent") - F.col("delivered")) / F.col("sent")).alias("loss_share"))
