"""Join each row with the last one before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventframes.session import checkpoint_root

HOUR_MS = 3_600_000


def last_before(df: DataFrame, key: Column, at: Column, history: DataFrame, key_column: str, order: list[str],
                out: str = "last", block_ms: int = HOUR_MS) -> DataFrame:
    """Add struct ``out`` to each row of ``df``: the row of ``history`` with
    the same key whose time is the latest at or before ``at``, or null.

    ``order`` names the columns of ``history`` that put it in order: the time,
    a timestamp, first, then what decides between equal times.

    Time is cut into blocks of ``block_ms``.  Rows are searched only in their
    own block; what was last before a block comes from a small table with one
    row for each key and block.  A key may so hold any share of all rows: its
    blocks are spread over the tasks.

    Both sides are read twice, so they are computed once and checkpointed."""
    checkpoint_root(df.sparkSession)
    block = lambda time: F.floor(F.unix_millis(time) / block_ms)
    struct = F.struct(*order, *[c for c in history.columns if c not in order])
    known = history.filter(F.col(key_column).isNotNull() & F.col(order[0]).isNotNull()).select(
        F.col(key_column).alias("_key"), block(F.col(order[0])).alias("_block"), F.col(order[0]).alias("_at"), struct.alias("_found")).checkpoint()
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns])
    asked = df.select(row.alias("_row"), key.alias("_key"), at.alias("_at")).withColumn("_block", block(F.col("_at"))).checkpoint()

    # The last of each block, seen from the blocks after it.
    ends = known.groupBy("_key", "_block").agg(F.max("_found").alias("_end"))
    blocks = ends.unionByName(asked.filter("_key is not null").select("_key", "_block").distinct(), allowMissingColumns=True)
    per_block = blocks.groupBy("_key", "_block").agg(F.max("_end").alias("_end"))
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_key", "_block", F.last("_end", ignorenulls=True).over(before).alias("_carried"))

    # Inside a block both sides are read in order of time, history first.
    both = known.unionByName(asked, allowMissingColumns=True)
    sofar = Window.partitionBy("_key", "_block").orderBy("_at", F.col("_row").isNotNull(), "_found").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.last("_found", ignorenulls=True).over(sofar)).filter("_row is not null")
    joined = inside.join(carried, ["_key", "_block"], "left")
    found = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.coalesce("_inside", "_carried"))
    return joined.select("_row.*", found.alias(out)).drop("_")
