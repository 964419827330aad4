"""The join with the last earlier row against a plain search."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventframes.operators.asof import last_before

START = datetime(2024, 3, 1)
key, minute = st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.integers(-90, 400))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(key, minute), max_size=25), st.lists(st.tuples(key, minute, st.integers(0, 3)), max_size=25))
def test_matches_a_plain_search(spark, asked, history):
    time = lambda m: None if m is None else START + timedelta(minutes=m)
    rows = [(i, k, time(m)) for i, (k, m) in enumerate(asked)]
    known = [(k, time(m), tie) for k, m, tie in history]
    df = spark.createDataFrame(rows, "id int, last int, at timestamp")  # a column named as the result's default
    past = spark.createDataFrame(known, "sensor int, time timestamp, tie int")
    got = last_before(df, F.col("last"), F.col("at"), past, "sensor", ["time", "tie"], out="found")
    want = {i: max([(t, tie) for s, t, tie in known if None not in (s, k, t, at) and s == k and t <= at], default=None) for i, k, at in rows}
    assert {r.id: r.found and (r.found.time, r.found.tie) for r in got.collect()} == want


def test_one_key_is_spread_over_tasks(spark):
    day = spark.range(24 * 60).select(F.lit(7).alias("sensor"), F.timestamp_seconds(F.col("id") * 60).alias("time"))
    merges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merges, "false")
    try:
        found = last_before(day, F.col("sensor"), F.col("time"), day, "sensor", ["time"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merges)
    assert len(found) == 24 * 60 and all(r.last.time == r.time for r in found)
    assert len({r.task for r in found}) > 4


def test_both_sides_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda i: computed.add(1) or i % 3, "long")
    rows = spark.range(50).select(counted("id").alias("sensor"), F.timestamp_seconds(F.col("id") * 60).alias("time"))
    assert len(last_before(rows, F.col("sensor"), F.col("time"), rows, "sensor", ["time"]).collect()) == 50
    assert computed.value <= 150  # the history's filter may count its rows once more
