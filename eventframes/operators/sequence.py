"""Ordered operations that stay bounded per task.

A window partitioned only by a sensor or a topic partition puts the whole
group into one task, and one hot sensor may hold a large share of all rows.
These helpers split each group into buckets of the ordering column (an hour
of event time, a block of offsets), work inside a bucket, and bridge the
bucket edges through a small per-bucket summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], carry: list[str], bucket: Column,
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: its value on the
    previous row within ``keys`` in ``order`` (null on a group's first row).

    Rows are windowed per (keys, bucket); the first row of a bucket takes
    the last row of the latest earlier non-empty bucket, found by a window
    over one summary row per bucket."""
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    lagged = staged.select(
        "*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry], F.row_number().over(w).alias("_rn")
    )
    fields = list(dict.fromkeys([*order, *carry]))
    last = staged.groupBy(*keys, b).agg(F.max(F.struct(*fields)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(b)
    bridge = last.select(*keys, b, F.lag("_last").over(wb).alias("_pl"))
    joined = lagged.join(bridge, [*keys, b], "left")
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_pl.{c}")).otherwise(F.col(f"_lag_{c}")))
    return out.drop(b, "_rn", "_pl", *[f"_lag_{c}" for c in carry])


def day_bucket(ts) -> Column:
    """The UTC day of a timestamp, as a bucket."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def hour_bucket(ts) -> Column:
    """The UTC hour of a timestamp, as a bucket."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c)


def block_bucket(n, size: int = 1 << 20) -> Column:
    """Blocks of ``size`` consecutive values, as buckets."""
    c = F.col(n) if isinstance(n, str) else n
    return F.floor(c / size)
