"""Merkle manifests against a plain tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventframes.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings from the bottom up."""
    paths, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(places):
            run = level[at - at % 3 : at - at % 3 + 3]
            paths[leaf] += [d for i, d in enumerate(run) if i != at % 3]
        level = [h(*level[i : i + 3]) for i in range(0, len(level), 3)]
        places = [at // 3 for at in places]
    return level[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    by_source = {}
    for source, key, text in rows:
        by_source.setdefault(source, []).append((key is not None, key, h(field(key), field(text))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(by_source[s])]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    return sorted(
        (leaf, trees[s][0], root, h(*path, *top))
        for s, top in zip(names, tops) for (*_, leaf), path in zip(sorted(by_source[s]), trees[s][1]))


def proven(spark, rows):
    df = spark.createDataFrame(rows, "source string, key bigint, leaf string")
    found = manifest.proven(df, F.col("source"), F.col("key"), manifest.record_digest(F.col("key"), F.col("leaf")))
    return found.select("*", manifest.path_digest(F.col("path")).alias("proof"), manifest.folded(F.col("leaf"), F.col("path")).alias("up"))


@pytest.mark.parametrize("sizes", [(1,), (3, 1), (4, 28, 1, 2), (1500, 730, 729, 1, 9, 10)])
def test_matches_a_plain_tree(spark, sizes):
    rows = [(f"ß{i}" if i else None, 7 * k % 10007, "é" * (k % 3)) for i, n in enumerate(sizes) for k in range(n)]
    got = proven(spark, rows).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.up == r.root for r in got)


def test_odd_rows_and_empty_tables(spark):
    # Repeated rows, null keys and texts; column names that are used inside.
    rows = [("a", 1, "x")] * 5 + [("a", None, None), (None, None, ""), ("", 2, "-")]
    got = proven(spark, rows).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected([(s, k, t) for s, k, t in rows])
    assert proven(spark, rows).filter("1 = 0").count() == 0
    assert manifest.proven(spark.createDataFrame([], "s string"), F.col("s"), F.col("s"), F.col("s")).count() == 0


def test_any_change_breaks_the_proof(spark):
    rows = proven(spark, [("a", k, "text") for k in range(40)])
    forged = rows.withColumn("forged", manifest.folded(manifest.record_digest(F.col("row.key"), F.lit("Text")), F.col("path")))
    assert forged.filter("forged = root").count() == 0
