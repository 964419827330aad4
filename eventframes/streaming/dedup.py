"""Keyed deduplication of a message stream without state that grows.

Kept messages are written to the sink by time bucket.  Each micro-batch parts
the copies of a (topic, key) by time and keeps, of those stamped within
``horizon`` of the earliest, the one with the smallest (partition, offset),
unless an earlier batch kept a copy that near; only the sink's buckets that
near are read.  Output is written per batch id, so a replayed
batch rewrites its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframes.model import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from eventframes.session import checkpoint_root
from eventframes.streaming.sinks import run_to_end

POSITION = ["topic", "partition", "offset"]


def time_bucket(horizon_ms: int) -> Column:
    """The span of ``horizon_ms`` that a message's timestamp lies in."""
    return F.floor(F.unix_millis("timestamp") / horizon_ms)


def first_copies(keyed: DataFrame, horizon_ms: int) -> DataFrame:
    """One message of each stretch of ``horizon_ms`` in which a key has copies,
    counted from its earliest: the first in order of position.  Of two that
    are still within ``horizon_ms`` of each other, the later one goes."""
    at = F.unix_millis("timestamp")
    earliest = keyed.groupBy("topic", "key").agg(F.min(at).alias("earliest"))
    parted = keyed.join(earliest, ["topic", "key"]).withColumn("stretch", F.floor((at - F.col("earliest")) / (horizon_ms + 1)))
    envelope = F.struct(*[c for c in ENVELOPE_COLUMNS if c not in ("topic", "key")], "bucket")
    # The position comes first in the order, so the least struct is the first copy.
    first = F.min_by(envelope, F.struct("partition", "offset", envelope)).alias("m")
    firsts = parted.groupBy("topic", "key", "stretch").agg(first).select("topic", "key", "stretch", "m.*")
    since = at - F.lag(at).over(Window.partitionBy("topic", "key").orderBy("stretch"))
    return firsts.withColumn("since", since).filter(F.col("since").isNull() | (F.col("since") > horizon_ms)).drop("since", "stretch")


def dedup_batch(batch: DataFrame, kept: DataFrame, horizon_ms: int) -> DataFrame:
    """The messages of a micro-batch to keep, given those ``kept`` before.

    Both have a ``bucket`` (see :func:`time_bucket`).  Messages with a null
    key are copies only if they have the same position."""
    firsts = first_copies(batch.filter(F.col("key").isNotNull()), horizon_ms)
    near = F.explode(F.array(*[F.col("bucket") + i for i in (-1, 0, 1)])).alias("bucket")
    seen = kept.filter(F.col("key").isNotNull()).select("topic", "key", F.unix_millis("timestamp").alias("at"), near).alias("seen")
    new = firsts.alias("new")
    same = [F.col(f"new.{c}") == F.col(f"seen.{c}") for c in ("topic", "key", "bucket")]
    late = F.abs(F.unix_millis("new.timestamp") - F.col("seen.at")) <= horizon_ms
    unkeyed = batch.filter(F.col("key").isNull()).dropDuplicates(POSITION)
    again = kept.filter(F.col("key").isNull()).select(*POSITION, "bucket")
    return new.join(seen, [*same, late], "left_anti").select(*ENVELOPE_COLUMNS, "bucket").unionByName(
        unkeyed.join(again, [*POSITION, "bucket"], "left_anti").select(*ENVELOPE_COLUMNS, "bucket"))


def dedup_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, horizon_ms: int = 600_000) -> DataFrame:
    """Run the keyed dedup over ``stream`` to the end of its input; return
    the kept messages written to ``sink``."""
    checkpoint_root(spark)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in ENVELOPE_SCHEMA)}, batch bigint, bucket bigint"
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").partitionBy("batch", "bucket").parquet(sink)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ENVELOPE_COLUMNS, time_bucket(horizon_ms).alias("bucket"))
        near = F.explode(F.array(*[F.col("bucket") + i for i in (-1, 0, 1)])).alias("bucket")
        written = spark.read.schema(schema).parquet(sink).filter(F.col("batch") < batch_id)
        kept = written.join(rows.select("bucket").distinct().select(near).distinct(), "bucket", "left_semi")
        # Rows of a bucket are brought together first, or each task would write a file to each bucket.
        found = dedup_batch(rows, kept, horizon_ms).hint("rebalance", "bucket")
        found.write.mode("overwrite").partitionBy("bucket").parquet(f"{sink}/batch={batch_id}")

    run_to_end(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(schema).parquet(sink).select(*ENVELOPE_COLUMNS)
