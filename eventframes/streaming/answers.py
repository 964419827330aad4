"""Send attempts that no message answers in time, found while both streams run.

Sends and messages are joined as streams within a time limit.  Either may run
ahead: the one behind decides how far time has gone on.  Once the limit of an
attempt has passed, the attempt is reported if it has met no message, and both
sides forget what is older.

A stream that has gone quiet, or brought nothing since a restart, tells no
time.  Marks written to a clock folder
tell it instead, on both sides at once, so the last attempts are judged too."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLOCK = "at timestamp"


def tick(spark: SparkSession, clock: str, at: datetime | None = None) -> None:
    """Let it be known in folder ``clock`` that all before ``at`` has arrived.

    Without a time the folder is only made ready to be followed."""
    spark.createDataFrame([(at,)] if at else [], CLOCK).write.mode("append").parquet(clock)


def unanswered(sends: DataFrame, messages: DataFrame, clock: DataFrame, limit: timedelta, lateness: timedelta) -> DataFrame:
    """The rows of stream ``sends`` (key, topic, sent_at and others) that no
    row of stream ``messages`` (topic, key_text, timestamp) answers, with
    ``overdue_at``, when their limit ran out.

    A message answers all attempts with its topic and key that were made at
    most ``limit`` before or after it.  Rows may come ``lateness`` after later
    ones of their stream; those that come later still are left out."""
    delay = f"{lateness // timedelta(milliseconds=1)} milliseconds"
    # The marks of both sides answer each other, so none is ever reported.
    mark = [F.lit("").alias("topic"), F.lit("").alias("key")]
    sent = sends.unionByName(clock.select(*mark, F.col("at").alias("sent_at")), allowMissingColumns=True)
    arrived = messages.select("topic", F.col("key_text").alias("key"), "timestamp").unionByName(clock.select(*mark, F.col("at").alias("timestamp")))
    arrived = arrived.toDF("arrived_topic", "arrived_key", "arrived_at")
    answers = (
        (F.col("topic") == F.col("arrived_topic")) & (F.col("key") == F.col("arrived_key"))
        & (F.col("arrived_at") >= F.col("sent_at") - F.lit(limit)) & (F.col("arrived_at") <= F.col("sent_at") + F.lit(limit))
    )
    met = sent.withWatermark("sent_at", delay).join(arrived.withWatermark("arrived_at", delay), answers, "left_outer")
    return met.filter("arrived_at is null").select(*sends.columns, (F.col("sent_at") + F.lit(limit)).alias("overdue_at"))
