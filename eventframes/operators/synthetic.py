"""Repeatable synthetic readings of any size.

``n // 2`` temperature rows with ids drawn uniformly from ``1..n//2`` and
readings normal around 25 (sd 4); the remaining rows are vibration with ids
from ``n//2+1..n`` and readings normal around 100 (sd 10).  Every draw is a
hash of the seed, a draw name and the row id, so the table does not depend
on the number of partitions or tasks, and a lost task recomputes the same
rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Population parameters per type: (name, mean, standard deviation).
TEMPERATURE = ("temperature", 25.0, 4.0)
VIBRATION = ("vibration", 100.0, 10.0)


def uniform(seed: int, draw: str, row: Column) -> Column:
    """A uniform draw in (0, 1) from the first 13 hex digits of an MD5."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(draw), row.cast("string"))), 1, 13), 16, 10)
    return (h.cast("double") + 0.5) / float(2**52)


def normal(seed: int, draw: str, row: Column) -> Column:
    """A standard normal draw by the Box-Muller transform."""
    u1, u2 = uniform(seed, f"{draw}:u1", row), uniform(seed, f"{draw}:u2", row)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def synthetic_readings(spark: SparkSession, n: int, seed: int, start_ms: int, step_ms: int = 0,
                       shuffle: bool = False) -> DataFrame:
    """``n`` readings: ``sensor_id, sensor_type, sensor_reading, event_timestamp``.

    Row ``i`` is stamped ``start_ms + i * step_ms`` (step 0 stamps every row
    alike, as records created in one batch are).  ``shuffle`` orders rows by
    a hash, which costs a full sort."""
    t = n // 2
    i = F.col("id")
    is_temp = i < t
    span = F.when(is_temp, F.lit(t)).otherwise(F.lit(n - t))
    base = F.when(is_temp, F.lit(1)).otherwise(F.lit(t + 1))
    sensor = (base + F.floor(uniform(seed, "sensor", i) * span)).cast("int")
    z = normal(seed, "reading", i)
    reading = F.when(is_temp, TEMPERATURE[1] + TEMPERATURE[2] * z).otherwise(VIBRATION[1] + VIBRATION[2] * z)
    out = spark.range(n).select(
        sensor.alias("sensor_id"),
        F.when(is_temp, F.lit(TEMPERATURE[0])).otherwise(F.lit(VIBRATION[0])).alias("sensor_type"),
        reading.alias("sensor_reading"),
        (F.lit(start_ms) + i * step_ms).cast("bigint").alias("event_timestamp"),
        i.alias("_row"),
    )
    if shuffle:
        out = out.orderBy(F.xxhash64(F.lit(seed), "_row"))
    return out.drop("_row")
