"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventframes.session import checkpoint_root

#: Slices of an evenly spread key; one slice is sorted in one task.
SLICES = 1024


def hash_slice(key: Column, slices: int = SLICES) -> Column:
    """The slice of a 64-bit hash; slices are ordered as the hashes are."""
    return F.floor((key.cast("double") / 2.0**64 + 0.5) * slices).cast("int")


def running_total(df: DataFrame, by: list[str], part: Column, order: list[Column], amount: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over earlier rows of the same
    ``by`` group, and ``total``, the sum over the whole group.

    Rows are ordered by ``part`` and then ``order``; ``part`` must not be
    null.  Only the rows of one (group, part) are ordered in one task; parts
    are joined through a table of their sums, so a group may hold any share
    of all rows.  ``by`` columns may be null; nulls form a group."""
    keys = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    staged = df.withColumns({"_part": part, "_amount": amount.cast("long")})
    sums = staged.groupBy(*by, "_part").agg(F.sum("_amount").alias("_sum"))
    whole = Window.partitionBy(*by)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(c).alias(f"_{c}") for c in by],
        F.col("_part").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_sum").over(whole).alias("total"),
    )
    within = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = staged.withColumn("_inside", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    match = F.col("_part") == F.col("_at")
    for key in keys:
        match = match & key
    return (
        inside.join(starts, match)
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_part", "_amount", "_inside", "_at", "_start", *[f"_{c}" for c in by])
    )


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place from 0 among the rows of its ``group`` sorted
    by ``order``, ``size``, the rows of the group, and ``group_id``, a number
    that rises with the group.

    Rows are sorted by range over all tasks, so a group may hold any share of
    them; only a count for each group and task is put in order afterwards.
    The sorted rows are checkpointed.  Nulls come first."""
    checkpoint_root(df.sparkSession)
    by = [group, *order]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)  # the upper bits name the task
    counts = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_group", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("size"), F.min("_first").over(whole).alias("group_id"),
    )
    joined = placed.join(starts, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn("at", F.col("_before") + F.col("_id") - F.col("_first")).drop("_id", "_group", "_part", "_first", "_before")
