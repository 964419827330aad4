from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventframes.operators.sequence import block_bucket, previous_in_order


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60), st.integers(-5, 5)), min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 7))
def test_previous_in_order_matches_one_window(spark, rows, size):
    # Rows made up for the test: (group, position, value); buckets of `size`
    # positions leave some buckets empty.
    df = spark.createDataFrame(rows, "g int, pos int, v int")
    got = previous_in_order(df, ["g"], ["pos"], ["v", "pos"], block_bucket("pos", size))
    w = Window.partitionBy("g").orderBy("pos")
    want = df.select("g", "pos", "v", F.lag("v").over(w).alias("prev_v"), F.lag("pos").over(w).alias("prev_pos"))
    assert sorted(map(tuple, got.select("g", "pos", "v", "prev_v", "prev_pos").collect())) == sorted(map(tuple, want.collect()))
