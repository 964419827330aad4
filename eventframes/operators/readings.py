"""Statistics, anomalies and time structure of readings.

Inputs are typed readings (``topic, key, sensor_id, sensor_type,
sensor_reading, event_timestamp`` ...), usually the exactly-once readings.
Aggregates are partial-then-final; windows run over per-sensor aggregates
or over day buckets of a sensor, never over a sensor's whole history in one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventframes.functions.text import code_points, normalize_type
from eventframes.functions.time import is_finite
from eventframes.operators.sequence import hour_bucket, previous_in_order
from eventframes.session import checkpoint_root

def reading() -> Column:
    """The reading column."""
    return F.col("sensor_reading")


def finite_only(c: Column) -> Column:
    """The value when finite, else null."""
    return F.when(is_finite(c), c)


def vocabulary(records: DataFrame) -> DataFrame:
    """Every raw type spelling with its normalized form and frequency."""
    return records.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sensor_id").alias("sensors")
    ).select("sensor_type", normalize_type("sensor_type").alias("normalized"), "rows", "sensors",
             code_points("sensor_type").alias("chars"))


def type_conflicts(records: DataFrame) -> DataFrame:
    """Sensors reporting more than one normalized type."""
    per = (
        records.filter(F.col("sensor_id").isNotNull() & F.col("sensor_type").isNotNull())
        .groupBy("sensor_id", normalize_type("sensor_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = per.groupBy("sensor_id").agg(
        F.array_sort(F.collect_list("type")).alias("types"),
        F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), "type")).alias("top"),
    )
    return g.filter(F.size("types") >= 2).select("sensor_id", "types", "rows", F.col("top.type").alias("dominant"))


def stats_by_type(readings: DataFrame) -> DataFrame:
    """Per topic and normalized type: counts, non-finite values and moments of
    finite readings, distinct sensors."""
    f = finite_only(reading())
    return readings.groupBy("topic", normalize_type("sensor_type").alias("type")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~is_finite(reading()), 1)).alias("non_finite"),
        F.avg(f).alias("mean"),
        F.stddev_samp(f).alias("stddev"),
        F.min(f).alias("min_reading"),
        F.max(f).alias("max_reading"),
        F.count_distinct("sensor_id").alias("sensors"),
    )


def histogram(readings: DataFrame, width: float = 5.0) -> DataFrame:
    """Finite readings per normalized type in bins of ``width``."""
    r = readings.filter(is_finite(reading()))
    q = reading() / width
    # floor() returns a bigint, which saturates for huge readings; doubles of
    # magnitude 2^52 or more are whole numbers already.
    whole = F.when(F.abs(q) >= float(2**52), q).otherwise(F.floor(q).cast("double"))
    bin_start = whole * width
    return r.groupBy(normalize_type("sensor_type").alias("type"), bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def top_sensors(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sensors with most readings.  Spark takes the top rows of
    each partition and merges them, so no task sees all sensors.  The
    per-sensor counts are checkpointed to the shared checkpoint folder, so
    the total and the top rows both come from them rather than from two
    passes over the readings."""
    checkpoint_root(readings.sparkSession)
    counts = (
        readings.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"))
        .checkpoint()
    )
    total = counts.agg(F.sum("readings")).first()[0]
    top = counts.orderBy(F.desc("readings"), F.asc("sensor_id")).limit(n)
    w = Window.orderBy(F.desc("readings"), F.asc("sensor_id"))
    # The window runs over the n rows left after the limit.
    return top.select(F.row_number().over(w).alias("rank"), "sensor_id", "readings",
                      (F.col("readings") / F.lit(total)).alias("share"))


def heavy_sensors(sensor_ids: DataFrame, report_share: float = 0.01, ignore_share: float = 0.005,
                  tracked: int = 10_000) -> DataFrame:
    """Sensors sending at least ``report_share`` of all messages, with
    approximate counts, in one aggregation of bounded memory.

    A frequent-items sketch (``approx_top_k``) tracking at most ``tracked``
    items is built per partition and merged; its count error is about
    N / (0.75 * tracked), far below the gap between ``ignore_share`` and
    ``report_share``.  Candidates are the top ``1 / ignore_share`` items,
    and a sensor is reported when its estimate passes the midpoint of the
    two shares.  N comes from the same aggregation."""
    k = int(math.ceil(1 / ignore_share))
    s = sensor_ids.filter(F.col("sensor_id").isNotNull())
    agg = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(sensor_id, {k}, {tracked})").alias("top"),
    )
    items = agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").cast("int").alias("sensor_id"), F.col("t.count").cast("bigint").alias("estimate"), "n"
    )
    cut = (report_share + ignore_share) / 2
    return items.filter(F.col("estimate") >= F.col("n") * cut).select(
        "sensor_id", "estimate", (F.col("estimate") / F.col("n")).alias("share")
    )


def distinct_sensors_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sensors per hour with HyperLogLog++ (relative error ``rsd``),
    capped by the exact number of readings."""
    r = readings.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull())
    g = r.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("sensor_id", rsd).alias("est")
    )
    return g.select("hour", "readings", F.least("est", "readings").alias("sensors_estimate"))


def reading_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per type; rank error at most
    1/accuracy of the rows."""
    r = readings.filter(is_finite(reading()))
    q = F.percentile_approx(reading(), [0.01, 0.5, 0.99], accuracy)
    return r.groupBy(normalize_type("sensor_type").alias("type")).agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "type", "readings", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")
    )


def _sensor_time_finite(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull() & is_finite(reading()))


def daily_drift(readings: DataFrame) -> DataFrame:
    """Daily mean per sensor and its change from the previous reporting day.
    The window runs over one row per sensor and day."""
    d = _sensor_time_finite(readings).groupBy("sensor_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(reading()).alias("mean")
    )
    w = Window.partitionBy("sensor_id").orderBy("day")
    prev = F.lag(F.struct("day", "mean")).over(w)
    return d.select("sensor_id", "day", "readings", "mean", prev.alias("p")).select(
        "sensor_id", "day", "readings", "mean", F.col("p.day").alias("prev_day"),
        (F.col("mean") - F.col("p.mean")).alias("change"),
    )


def hourly_gapfill(readings: DataFrame) -> DataFrame:
    """Each sensor on an hourly grid from its first to its last reading hour,
    the last observed hourly mean carried across silent hours."""
    hourly = _sensor_time_finite(readings).groupBy("sensor_id", F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(reading()).alias("mean")
    )
    # Each observed hour fills the hours up to the next one, a day at a time.
    after = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    last = F.coalesce(after - F.expr("INTERVAL 1 HOUR"), F.col("hour")).alias("last")
    days = hourly.select("*", last).select("*", F.explode(F.sequence(F.to_date("hour"), F.to_date("last"))).alias("day"))
    start = F.greatest(F.col("day").cast("timestamp"), F.col("hour"))
    end = F.least(F.col("day").cast("timestamp") + F.expr("INTERVAL 23 HOURS"), F.col("last"))
    filled = days.select("*", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("at"))
    observed = F.col("at") == F.col("hour")
    return filled.select(
        "sensor_id", F.col("at").alias("hour"), observed.alias("observed"),
        F.when(observed, F.col("readings")).otherwise(F.lit(0)).cast("bigint").alias("readings"), F.col("mean").alias("value"),
    )


def time_collisions(records: DataFrame) -> DataFrame:
    """(sensor, event time) pairs shared by several distinct readings, with their
    distinct values (NaN once)."""
    r = records.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull())
    g = r.groupBy("sensor_id", "event_timestamp").agg(
        F.count_distinct("reading_id").alias("readings"), F.count_distinct("sensor_reading").alias("distinct_values")
    )
    return g.filter(F.col("readings") > 1)


def type_model(readings: DataFrame) -> DataFrame:
    """Mean and population standard deviation of finite readings per type."""
    r = readings.filter(is_finite(reading()) & F.col("sensor_type").isNotNull())
    return r.groupBy(normalize_type("sensor_type").alias("type")).agg(F.avg(reading()).alias("mean"), F.stddev_pop(reading()).alias("sd"))


def zscore_anomalies(readings: DataFrame, model: DataFrame, k: float = 4.0) -> DataFrame:
    """Readings more than ``k`` standard deviations from their type's mean under ``model``."""
    r = readings.filter(is_finite(reading()) & F.col("sensor_type").isNotNull()).withColumn("type", normalize_type("sensor_type"))
    j = r.join(model, "type")
    z = (reading() - F.col("mean")) / F.col("sd")
    return j.filter((F.col("sd") > 0) & (F.abs(reading() - F.col("mean")) > k * F.col("sd"))).select(
        "topic", "key", "sensor_id", "type", "sensor_reading", "mean", "sd", z.alias("z")
    )


def robust_baseline(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Per type, drop readings beyond ``k`` standard deviations of the mean of
    what is left until nothing is dropped.

    What is left always lies between two bounds, so a round is one
    aggregation over the readings within their type's bounds; the table of
    bounds has a row per type and is checkpointed."""
    checkpoint_root(readings.sparkSession)
    r = readings.filter(is_finite(reading()) & F.col("sensor_type").isNotNull()).select(
        normalize_type("sensor_type").alias("type"), reading().alias("x")
    ).checkpoint()
    stats = [F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s")]
    spreads = lambda s: F.col(s).between(F.lit(5e-324), F.lit(1.7976931348623157e308))
    state = r.groupBy("type").agg(*stats).select(
        "type", F.col("m").alias("mean"), F.col("s").alias("sd"), F.col("n").alias("kept"), F.col("n").alias("all"), F.lit(0).alias("rounds"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), spreads("s").alias("active"),
    ).checkpoint()
    while not state.filter("active").isEmpty():
        state = state.withColumns({
            "low": F.greatest("low", F.col("mean") - k * F.col("sd")), "high": F.least("high", F.col("mean") + k * F.col("sd")),
        })
        left = r.join(state.filter("active").select("type", "low", "high"), "type").filter("x BETWEEN low AND high")
        joined = state.join(left.groupBy("type").agg(*stats), "type", "left")
        fewer = F.coalesce(F.col("n") < F.col("kept"), F.lit(False))
        state = joined.select(
            "type", *[F.when(fewer, F.col(new)).otherwise(F.col(old)).alias(old) for new, old in (("m", "mean"), ("s", "sd"), ("n", "kept"))],
            "all", (F.col("rounds") + fewer.cast("int")).alias("rounds"), "low", "high", (fewer & spreads("s")).alias("active"),
        ).checkpoint()
    return state.select("type", "mean", "sd", "kept", (F.col("all") - F.col("kept")).alias("dropped"), "rounds")


def silent_gaps(readings: DataFrame, min_gap_ms: int = 3_600_000) -> DataFrame:
    """Consecutive distinct event times of a sensor more than ``min_gap_ms``
    apart.  Ordered per (sensor, hour) and bridged across hours."""
    t = (
        readings.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .select("sensor_id", "event_timestamp").distinct()
    )
    p = previous_in_order(t, ["sensor_id"], ["event_timestamp"], ["event_timestamp"], hour_bucket("event_timestamp"))
    gap = F.unix_millis("event_timestamp") - F.unix_millis("prev_event_timestamp")
    return p.filter(gap > min_gap_ms).select(
        "sensor_id", F.col("prev_event_timestamp").alias("gap_start"), F.col("event_timestamp").alias("gap_end"), gap.alias("gap_ms")
    )


def rolling_anomalies(readings: DataFrame, n: int = 20, k: float = 4.0, block: int = 4096) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from the mean of
    the same sensor's previous ``n`` readings.

    Each sensor's readings get a position in their order: counts per
    (sensor, hour) are summed into hour offsets over one row per
    sensor-hour, and a row number within the hour is added.  Positions are
    then cut into blocks of ``block`` rows; the last ``n`` rows of each block are copied
    into the next one as context, so every window task holds at most
    ``block + n`` rows however many readings a sensor has."""
    order = ["event_timestamp", "topic", "partition", "offset"]
    r = _sensor_time_finite(readings).select("sensor_id", *order, "sensor_reading").withColumn("_hour", hour_bucket("event_timestamp"))
    per_hour = r.groupBy("sensor_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    wh = Window.partitionBy("sensor_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_hour.select("sensor_id", "_hour", F.coalesce(F.sum("_n").over(wh), F.lit(0)).alias("_start"))
    wr = Window.partitionBy("sensor_id", "_hour").orderBy(*order)
    pos = r.withColumn("_rn", F.row_number().over(wr)).join(starts, ["sensor_id", "_hour"]).withColumn(
        "_pos", F.col("_start") + F.col("_rn") - 1
    )
    pos = pos.withColumn("_block", F.floor(F.col("_pos") / block))
    own = pos.withColumn("_context", F.lit(False))
    ctx = pos.filter(F.col("_pos") % block >= block - n).withColumn("_block", F.col("_block") + 1).withColumn("_context", F.lit(True))
    both = own.unionByName(ctx)
    w = Window.partitionBy("sensor_id", "_block").orderBy("_pos").rowsBetween(-n, -1)
    stats = both.select(
        "*", F.count(reading()).over(w).alias("_cnt"), F.avg(reading()).over(w).alias("baseline_mean"), F.stddev_samp(reading()).over(w).alias("baseline_sd")
    ).filter(~F.col("_context"))
    flagged = stats.filter(
        (F.col("_cnt") == n) & (F.col("baseline_sd") > 0) & (F.abs(reading() - F.col("baseline_mean")) > k * F.col("baseline_sd"))
    )
    return flagged.select("sensor_id", "topic", "partition", "offset", "event_timestamp", "sensor_reading", "baseline_mean", "baseline_sd")


def payload_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct body (byte-for-byte), from its earliest receipt
    (ties to the smaller payload id, then to a row naming its source); null
    bodies each stay a row of their own."""
    bodies = raw.filter(F.col("body").isNotNull()).groupBy("body").agg(
        F.min(F.struct("received_at", "payload_id", F.col("source").isNull().alias("_nosrc"), "source")).alias("first"),
        F.count(F.lit(1)).alias("receipts"),
        F.max("received_at").alias("last_received_at"),
    ).select("first.payload_id", "first.received_at", "first.source", "receipts", "last_received_at")
    nulls = raw.filter(F.col("body").isNull()).select(
        "payload_id", "received_at", "source", F.lit(1).cast("bigint").alias("receipts"), F.col("received_at").alias("last_received_at")
    )
    return bodies.unionByName(nulls)


def gateway_quality(checked: DataFrame) -> DataFrame:
    """Per gateway: bodies, contract breaks, time range and bodies repeated
    from an earlier receipt (from any gateway)."""
    totals = checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    # A body counts as repeated except at its first receipt; receipts are
    # reduced to one row per gateway and body before bodies are compared.
    times = checked.filter(F.col("body").isNotNull()).groupBy("source", "body", "received_at").agg(F.count(F.lit(1)).alias("n"))
    own = times.groupBy("source", "body").agg(F.sum("n").alias("n"), F.min(F.struct("received_at", "n")).alias("first"))
    first = own.groupBy("body").agg(F.min("first.received_at").alias("_first"))
    again = F.col("n") - F.when(F.col("first.received_at") == F.col("_first"), F.col("first.n")).otherwise(F.lit(0))
    repeats = own.join(first, "body").groupBy(F.col("source").alias("_source")).agg(F.sum(again).alias("repeated_bodies"))
    return totals.join(repeats, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "payloads", "invalid", (F.col("invalid") / F.col("payloads")).alias("invalid_share"),
        "first_received", "last_received", F.coalesce("repeated_bodies", F.lit(0)).alias("repeated_bodies"))


def violation_summary(checked: DataFrame, total: int) -> DataFrame:
    """Bodies per violation label; ``total`` is the number of bodies checked."""
    ex = checked.select("payload_id", F.explode("violations").alias("violation"))
    return ex.groupBy("violation").agg(F.count(F.lit(1)).alias("payloads"), F.min("payload_id").alias("example_id")).select(
        "violation", "payloads", (F.col("payloads") / F.lit(total if total else None)).alias("share"), "example_id"
    )
