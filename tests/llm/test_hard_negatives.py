"""Hard negatives against all pairs."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventframes.llm import hard_negatives as mining


def all_pairs(rows, asks, positives=5, negatives=3, window=(50, 95)):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in sound:
        if asks(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in sound)
            for score, positive, _ in [s for s in scored if s[1] != i and s[2] == label][:positives]:
                inside = [s for s in scored if s[2] != label and window[0] * -score <= 100 * -s[0] <= window[1] * -score]
                found += [(i, positive, rank + 1, j, -score, -s) for rank, (s, j, _) in enumerate(inside[:negatives])]
    return Counter(found)


def mined(spark, rows, step):
    df = spark.createDataFrame(rows, "id bigint, label int, vector array<float>")
    return Counter(map(tuple, mining.hard_negatives(df, F.col("id"), F.col("label"), F.col("vector"), F.col("id") % step == 0).collect()))


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "TREE_ROWS", 7)
    monkeypatch.setattr(mining, "SLICE_ROWS", 50)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6)).astype("f4")
    # Rows near a few centres, so that bounds leave some out; every fifth is a copy of row 3.
    vectors = [centres[i % 4] + (draw.normal(size=6) / 20).astype("f4") for i in range(260)]
    rows = [(i, int(draw.integers(3)), vectors[3 if i % 5 == 0 else i].tolist()) for i in range(260)]
    assert mined(spark, rows, 10) == all_pairs(rows, lambda i: i % 10 == 0)


def test_bounds_leave_candidates_out():
    draw = np.random.default_rng(1)
    near = np.repeat(np.eye(2) * 256, 50, axis=0) + draw.integers(-3, 3, (100, 2))
    rows = mining.Rows.__new__(mining.Rows)
    rows.ids, rows.labels, rows.vectors, rows.scores = np.arange(100), np.zeros(100, int), near, [[]] * 100
    chosen = [len(c) for _, c, _ in mining.rescored(rows, rows, lambda a, low, high: high >= 50_000)]
    assert sum(chosen) < 60 * 100


def test_odd_rows_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.5, 0.5]), (3, None, [1.0, 1.0]), (4, 2, None), (5, 2, [float("nan"), 1.0]),
            (6, 2, [None, 1.0]), (7, 2, []), (8, 2, [float("inf"), 0.0]), (9, 3, [0.5, 0.5]), (9, 3, [0.5, 0.5])]
    assert mined(spark, rows, 10) == all_pairs(rows, lambda i: i % 10 == 0) != Counter()
    assert mined(spark, [], 10) == Counter()
    assert mined(spark, [(1, 1, [1.0])], 10) == Counter()


def test_vectors_are_not_sent_through_the_driver(spark):
    rows = "array(struct(id, 1 as label, array(1) as vector, array(0L) as scores))"
    trees = spark.range(3).selectExpr("id as tree", f"{rows} as tree_rows")
    slices = spark.range(3).selectExpr("id as slice", f"{rows} as slice_rows")
    found = mining._compared(trees, slices, lambda anchors, rows: [(anchors.ids[0], 0, rows.ids[0], 1)])
    assert found.count() == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
