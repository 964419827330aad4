"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventframes.session import checkpoint_root


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``low``, the least node among u and its v's."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("_u"), F.least("u", "low").alias("low"))
    return edges.join(low, F.col("u") == F.col("_u"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (two columns of one type, no nulls) to the
    least node it can reach, as ``node`` and ``root``.  Nodes that have an
    edge to themselves only are left out.

    Alternates the large-star and small-star steps, which link every
    neighbour to the least one, until the edges no longer change.  Steps are
    aggregates and joins, so a node may have any number of neighbours; the
    edges are checkpointed after each round."""
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        edges = _smallest_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        stars = _smallest_neighbour(edges)
        edges = stars.select("v", "low").union(stars.select("u", "low")).toDF("u", "v").filter("u != v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.toDF("node", "root").union(edges.select("v", "v").distinct())
        before = now
