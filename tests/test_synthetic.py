from pyspark.sql import functions as F

from eventframes.operators.synthetic import synthetic_readings


def test_counts_ids_and_moments(spark):
    n = 10_000
    df = synthetic_readings(spark, n, seed=3, start_ms=1_709_251_200_000)
    by = {r.sensor_type: r for r in df.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("c"), F.min("sensor_id").alias("lo"), F.max("sensor_id").alias("hi"),
        F.avg("sensor_reading").alias("m"), F.stddev("sensor_reading").alias("s"),
        F.count_distinct("sensor_id").alias("ids")).collect()}
    t, v = by["temperature"], by["vibration"]
    assert (t.c, v.c) == (5000, 5000)
    assert 1 <= t.lo and t.hi <= 5000 and 5001 <= v.lo and v.hi <= 10000
    assert abs(t.m - 25) < 0.25 and abs(v.m - 100) < 0.6
    assert abs(t.s - 4) < 0.2 and abs(v.s - 10) < 0.5
    assert 0.58 < (t.ids + v.ids) / n < 0.68


def test_small_sizes(spark):
    assert synthetic_readings(spark, 0, 1, 0).count() == 0
    one = synthetic_readings(spark, 1, 1, 0).collect()
    assert [(r.sensor_type, r.sensor_id) for r in one] == [("vibration", 1)]


def test_independent_of_partitioning(spark):
    a = synthetic_readings(spark, 500, 9, 0, 1000).collect()
    b = synthetic_readings(spark, 500, 9, 0, 1000).repartition(7).orderBy("event_timestamp").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
