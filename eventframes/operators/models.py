"""Models over readings, trained with Spark ML on per-sensor or per-reading
features; training data is distributed, only model parameters reach the
driver."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframes.functions.text import normalize_type
from eventframes.functions.time import is_finite
from eventframes.session import checkpoint_root

LABELS = ("temperature", "vibration")
#: What sensors of each type usually read, where no labels tell.
USUAL = (25.0, 100.0)


def reading() -> Column:
    """The reading column."""
    return F.col("sensor_reading")


def _signed_log(c: Column) -> Column:
    """A logarithm that keeps the sign, so readings of any size are features."""
    return F.signum(c) * F.log1p(F.abs(c))


def sensor_levels(records: DataFrame, min_readings: int = 5) -> DataFrame:
    """Per sensor the median of its finite readings, and its most frequent
    usable label (ties to the smaller text)."""
    r = records.filter(F.col("sensor_id").isNotNull())
    levels = r.filter(is_finite(reading())).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(reading(), 0.5, 1000).alias("level"),
    ).filter(F.col("n") >= min_readings)
    lab = r.select("sensor_id", normalize_type("sensor_type").alias("label")).filter(F.col("label").isin(*LABELS))
    counts = lab.groupBy("sensor_id", "label").agg(F.count(F.lit(1)).alias("c"))
    top = counts.groupBy("sensor_id").agg(F.min(F.struct((-F.col("c")).alias("nc"), "label")).alias("t"))
    return levels.join(top.select("sensor_id", F.col("t.label").alias("labelled")), "sensor_id", "left")


def infer_sensor_types(records: DataFrame, folds: int = 5) -> DataFrame:
    """Predict each sensor's type: the one whose sensors usually read closest
    to it.

    What a type usually reads is learned from the labelled sensors of the
    other folds, so no sensor's labels count for itself; a type without
    labelled sensors there keeps its known usual reading."""
    checkpoint_root(records.sparkSession)
    fold = F.pmod(F.xxhash64("sensor_id"), F.lit(folds)).cast("int")
    sensors = sensor_levels(records).withColumn("fold", fold).checkpoint()
    others = F.explode(F.array_remove(F.array(*map(F.lit, range(folds))), F.col("fold")))
    usual = sensors.select(others.alias("fold"), "level", "labelled").groupBy("fold").agg(
        *[F.percentile_approx(F.when(F.col("labelled") == label, F.col("level")), 0.5, 1000).alias(label) for label in LABELS])
    gaps = [F.abs(F.col("level") - F.coalesce(label, F.lit(known))) for label, known in zip(LABELS, USUAL)]
    return sensors.join(usual, "fold", "left").select(
        F.col("sensor_id").cast("bigint").alias("sensor_id"),
        F.when(gaps[0] <= gaps[1], LABELS[0]).otherwise(LABELS[1]).alias("predicted"), "labelled",
    )


def mixture_fit(spark: SparkSession, readings: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """A two-component Gaussian mixture over all finite readings: weight, mean
    and standard deviation of each component, lower mean first.

    A third component, equally likely everywhere, takes the rare spikes, so
    none has to be left out; ``spikes`` is how many readings it explains.
    Each step of the fit is one aggregate that returns a few numbers."""
    x = reading()
    finite = readings.filter(is_finite(x))
    start = finite.agg(F.percentile_approx(x, [0.1, 0.25, 0.75, 0.9], 10_000).alias("q"), F.count(F.lit(1)).alias("n")).first()
    schema = "component int, weight double, mean double, sd double, readings bigint, spikes double"
    if not start.n:
        return spark.createDataFrame([], schema)
    width = max(start.q[3] - start.q[0], 1e-9)
    parts = [(0.49, start.q[1], width / 4), (0.49, start.q[2], width / 4)]
    floor, rest, last = width * 1e-6, 0.02, None
    while True:
        density = [F.lit(w / s) * F.exp(-F.pow((x - m) / s, F.lit(2)) / 2) for w, m, s in parts]
        total = density[0] + density[1] + F.lit(rest / (100 * width))
        shares = [d / total for d in density]
        sums = finite.agg(*[f for r, (_, m, _) in zip(shares, parts) for f in (
            F.sum(r), F.sum(F.when(r > 0, r * (x - m))), F.sum(F.when(r > 0, r * F.pow(x - m, F.lit(2)))))]).first()
        new = []
        for (_, m, s), (n, first, second) in zip(parts, (sums[:3], sums[3:])):
            shift = (first or 0.0) / n if n else 0.0
            new.append((max(n, 1e-9) / start.n, m + shift, max(((second or 0.0) / n - shift**2 if n else s * s), floor**2) ** 0.5))
        parts, rest = new, max(1 - new[0][0] - new[1][0], 1e-9)
        if last is not None and all(abs(a - b) <= tolerance * width for p, q in zip(parts, last) for a, b in zip(p, q)):
            break
        last = parts
    seen = parts[0][0] + parts[1][0]
    rows = sorted(((w / seen, m, s) for w, m, s in parts), key=lambda p: p[1])
    return spark.createDataFrame([(i, *p, start.n, rest * start.n) for i, p in enumerate(rows)], schema)


def profile_clusters(readings: DataFrame, k: int = 3, seed: int = 5) -> DataFrame:
    """Cluster sensors by level (log of the median), spread (distance
    of the quartiles' logs) and rate (readings per active hour) with k-means on
    standardized features."""
    r = readings.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull() & is_finite(reading()))
    prof = r.groupBy("sensor_id").agg(
        F.percentile_approx(reading(), [0.25, 0.5, 0.75], 1000).alias("q"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.date_trunc("hour", "event_timestamp")).alias("hours"),
    ).select(
        "sensor_id", _signed_log(F.col("q")[1]).alias("level"), (_signed_log(F.col("q")[2]) - _signed_log(F.col("q")[0])).alias("spread"),
        "readings", (F.col("readings") / F.col("hours")).alias("rate"),
    ).checkpoint()
    if prof.isEmpty():
        return prof.select("sensor_id", F.lit(0).alias("cluster"), "level", "spread", "rate", "readings")
    vec = VectorAssembler(inputCols=["level", "spread", "rate"], outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("sensor_id", F.col("cluster").cast("int").alias("cluster"), "level", "spread", "rate", "readings")


def hourly_forecast(readings: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Next-hour mean per sensor: an exponentially weighted mean of all its
    observed hourly means (weight ``alpha`` on the newest).  Windows run over
    one row per sensor and hour."""
    r = readings.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull() & is_finite(reading()))
    hourly = r.groupBy("sensor_id", F.date_trunc("hour", "event_timestamp").alias("hour")).agg(F.avg(reading()).alias("mean"))
    w = Window.partitionBy("sensor_id").orderBy(F.desc("hour"))
    recent = hourly.withColumn("age", F.row_number().over(w) - 1)
    weight = F.pow(F.lit(1 - alpha), F.col("age"))
    return recent.groupBy("sensor_id").agg(
        F.max("hour").alias("last_hour"),
        (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("forecast"),
        F.count(F.lit(1)).alias("hours_used"),
    ).select("sensor_id", "last_hour", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"), "forecast", "hours_used")
