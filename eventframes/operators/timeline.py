"""How many of many spans of time are open at every moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def open_spans(df: DataFrame, start: Column, end: Column, block_ms: int = HOUR_MS) -> DataFrame:
    """The longest periods in which the number of open spans stays the same,
    as ``period_start``, ``period_end`` (exclusive) and ``active``.

    A span is open from ``start`` to before ``end``; those without a length or
    with a null end take no part.  No spans are paired: a start counts one up,
    an end one down, and the changes are added up in order of time.  That is
    done in blocks of ``block_ms``, each of which begins with the sum of the
    blocks before it."""
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    points = df.filter(start < end).select(F.inline(F.array(change(start, 1), change(end, -1))))
    changes = points.groupBy("at").agg(F.sum("change").alias("change")).filter("change <> 0")
    changes = changes.withColumn("block", F.floor(F.unix_millis("at") / block_ms))

    # One row for each block that has a change, however many spans there are.
    blocks = changes.groupBy("block").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    order = Window.orderBy("block")
    before = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, -1))
    carried = blocks.select("block", F.coalesce(before, F.lit(0)).alias("before"), F.lead("first").over(order).alias("next"))

    inside = Window.partitionBy("block").orderBy("at")
    active = F.col("before") + F.sum("change").over(inside)
    end_of_period = F.coalesce(F.lead("at").over(inside), F.col("next"))
    periods = changes.join(carried, "block").select(F.col("at").alias("period_start"), end_of_period.alias("period_end"), active.alias("active"))
    return periods.filter("period_end is not null")
