"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows of a source are the leaves of a tree, the roots of the sources those of
another.  A store maps a digest to the digests below it.  A row's proof is
found by descending from the root by the digits of the row's rank, taking up
the children passed by on the way, and reversing what was taken.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventframes.llm.ordering import ranked

#: Children of a node.
WIDTH = 3
#: A record of the store reaches this many levels down, to at most ``SPAN`` digests.
LEVELS = 6
SPAN = WIDTH**LEVELS


def record_digest(*fields: Column) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the UTF-8 byte count of
    its text, a colon and the text, so that no two records read the same."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a ``path``, from the leaf up."""
    return _joined_digest(F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def _records(nodes: DataFrame) -> DataFrame:
    """One record for every ``SPAN`` neighbours among the nodes of a tree:
    ``levels`` holds them and the levels above, up to a single ``digest``.

    Levels are added while the tree has several nodes, even where this record
    has only one left."""
    grouped = nodes.groupBy("tree", "size", F.expr(f"at div {SPAN}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("at").alias("i"), "digest")))["digest"].alias("lowest"))

    def above(levels: Column, height: Column) -> Column:
        top = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(top) - 1) / WIDTH).cast("int"))
        higher = F.transform(runs, lambda run: _joined_digest(F.slice(top, run * WIDTH + 1, F.lit(WIDTH))))
        return F.when(F.col("size") > F.pow(F.lit(WIDTH), height), F.array_append(levels, higher)).otherwise(levels)

    levels = F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.array("lowest"), above)
    return grouped.select("tree", "size", "at", levels.alias("levels")).withColumn("digest", F.element_at("levels", -1)[0])


def _steps(levels: Column, digit: Column) -> Column:
    """From a record's top down to its ``digit``-th lowest digest, the
    siblings left and right of the child taken at each level."""
    def step(height: Column) -> Column:
        level = F.element_at(levels, height)
        child = F.floor(digit / F.pow(F.lit(WIDTH), height - 1)).cast("int")
        left = F.slice(level, child - child % WIDTH + 1, child % WIDTH)
        right = F.slice(level, child + 2, WIDTH - 1 - child % WIDTH)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    heights = F.when(F.size(levels) > 1, F.sequence(F.size(levels) - 1, F.lit(1), F.lit(-1))).otherwise(F.array().cast("array<int>"))
    return F.transform(heights, step)


class Forest(NamedTuple):
    """Trees over nodes (``tree``, ``at``, ``size``, ``digest``, ``row``).

    ``rounds`` are the records, those over the nodes first; each later round
    stands on the digests of the one before."""

    nodes: DataFrame
    rounds: list[DataFrame]

    @staticmethod
    def over(nodes: DataFrame) -> Forest:
        rounds, below = [], nodes
        while not rounds or not below.isEmpty():
            rounds.append(_records(below).checkpoint())
            tops = rounds[-1].filter(F.col("size") > SPAN)
            below = tops.select("tree", "at", F.ceil(F.col("size") / SPAN).alias("size"), "digest")
        return Forest(nodes, rounds)

    def roots(self) -> DataFrame:
        """The ``tree``, its root's ``digest`` and the ``round`` that holds it."""
        tops = [r.filter(F.col("size") <= SPAN).select("tree", "digest", F.lit(i).alias("round")) for i, r in enumerate(self.rounds)]
        return reduce(DataFrame.union, tops)

    def descend(self, heads: DataFrame) -> DataFrame:
        """Every node's ``row`` with its ``path`` from the root down.

        ``heads`` gives for each tree its root (see :meth:`roots`), the
        ``path`` that led there, and ``about``, which is handed on.  Nodes
        below one record go down together, so only what a record reaches is
        looked up by digest, not each node."""
        begun = heads.select("tree", F.lit(0).cast("bigint").alias("at"), "digest", "path", "about", "round")
        held = None
        for i in reversed(range(len(self.rounds))):
            here = begun.filter(F.col("round") == i).drop("round")
            held = here if held is None else held.union(here)
            # Equal nodes have one record, whatever trees they are in.
            store = self.rounds[i].select("digest", "levels").dropDuplicates(["digest"])
            opened = held.join(store, "digest")
            if i:
                children = opened.select("tree", "at", "path", "about", "levels", F.posexplode(F.get("levels", F.lit(0))).alias("digit", "digest"))
                held = children.select(
                    "tree", (F.col("at") * SPAN + F.col("digit")).alias("at"), "digest",
                    F.concat("path", _steps(F.col("levels"), F.col("digit"))).alias("path"), "about")
        asked = self.nodes.groupBy("tree", F.expr(f"at div {SPAN}").alias("at")).agg(
            F.collect_list(F.struct((F.col("at") % SPAN).cast("int").alias("digit"), "digest", "row")).alias("asked"))
        each = asked.join(opened.drop("digest"), ["tree", "at"]).select("path", "about", "levels", F.inline("asked"))
        return each.select("row", "digest", "about", F.concat("path", _steps(F.col("levels"), F.col("digit"))).alias("path"))


def proven(df: DataFrame, source: Column, key: Column, digest: Column) -> DataFrame:
    """Each row of ``df`` as struct ``row`` with its ``leaf``, the ``subroot``
    of its source, the ``root`` of all, and ``path``: from the leaf up, the
    digests ``left`` and ``right`` of it that hash to its parent with it.

    Leaves of a source are in order of ``key`` and then ``digest``, sources in
    order of their UTF-8 bytes; nulls come first in both.  Nodes have three
    children, the last of a level as many as are left.  Repeated rows are
    leaves each; an empty table has no root."""
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns])
    leaves = df.select(row.alias("row"), source.alias("source"), key.alias("key"), digest.alias("digest"))
    placed = ranked(leaves, "source", ["key", "digest"]).select(F.col("group_id").alias("tree"), "at", "size", "digest", "row")
    trees = Forest.over(placed)
    subroots = trees.roots().withColumn("all", F.lit(0))
    top = Forest.over(ranked(subroots, "all", ["tree"]).select(
        F.lit(0).cast("bigint").alias("tree"), "at", "size", "digest", F.struct("tree", "round").alias("row")))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    sources = top.descend(top.roots().select("*", nothing.alias("path"), F.col("digest").alias("about")))
    heads = sources.select("row.tree", "row.round", "digest", "path", F.struct(F.col("about").alias("root"), F.col("digest").alias("subroot")).alias("about"))
    found = trees.descend(heads)
    return found.select("row", F.col("digest").alias("leaf"), "about.subroot", "about.root", F.reverse("path").alias("path"))
