"""Counts of readings and sensors that can be stored, merged and summed up by
any grouping.

A stored row has the number of readings of one topic, day and type, and a
sketch of their sensors.  Sketches merge without counting a sensor twice, so
totals for any span of days come from stored rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventframes.functions.text import normalize_type

GROUPED = ["topic", "day", "type"]
#: Binary logarithm of a sketch's registers; the standard error is about 1.04 / sqrt(2 ** 13), or 1.2%.
SKETCH_BITS = 13


def traffic_counts(readings: DataFrame) -> DataFrame:
    """Readings as rows to store."""
    groups = ["topic", F.to_date("event_timestamp").alias("day"), normalize_type("sensor_type").alias("type")]
    return readings.groupBy(*groups).agg(
        F.count("*").alias("readings"), F.hll_sketch_agg("sensor_id", F.lit(SKETCH_BITS)).alias("sensors"))


def merged_counts(counts: DataFrame) -> DataFrame:
    """One row for each topic, day and type, from rows stored at different times."""
    return counts.groupBy(*GROUPED).agg(F.sum("readings").alias("readings"), F.hll_union_agg("sensors").alias("sensors"))


def by_every_grouping(counts: DataFrame) -> DataFrame:
    """Readings and estimated sensors by every subset of topic, day and type.

    ``level`` names the columns of the subset; the others are null."""
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in GROUPED])
    sensors = F.least(F.hll_sketch_estimate(F.hll_union_agg("sensors")), F.sum("readings"))
    totals = counts.cube(*GROUPED).agg(level.alias("level"), F.sum("readings").alias("readings"), sensors.alias("sensors"))
    return totals.select("level", *GROUPED, "readings", "sensors")
