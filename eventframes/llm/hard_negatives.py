"""Find hard negatives: rows of other labels that score almost as high for an
anchor as its positives do.

Anchors are linked in a spanning tree.  A candidate's score for an anchor can
differ from that for its parent by no more than the distance between the two
anchors times the candidate's norm, so only candidates whose bounds overlap
what is looked for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventframes.llm.ordering import ranked

#: Anchors in a tree, and candidates compared with it at once.
TREE_ROWS, SLICE_ROWS = 256, 4096
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
LARGEST = 1 << 20
ROWS = "array<struct<id:bigint,label:int,vector:array<int>,scores:array<bigint>>>"


def whole_components(vector: Column) -> Column:
    """A vector in whole steps of 1/256; null if any component is null or not
    finite.  Components beyond 4096 count as 4096, so that sums stay exact."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    return F.when(sound, F.transform(vector, steps))


class Rows:
    """A bounded number of rows as arrays.  Vectors that lack components count
    as zero there."""

    def __init__(self, rows: pa.Array, width: int = 0):
        self.ids = rows.field("id").to_numpy(zero_copy_only=False)
        self.labels = rows.field("label").to_numpy(zero_copy_only=False)
        self.scores = rows.field("scores").to_pylist()
        parts = [np.asarray(v) for v in rows.field("vector").to_numpy(zero_copy_only=False)]
        self.vectors = np.zeros((len(parts), max([width, *map(len, parts)])))
        for place, part in zip(self.vectors, parts):
            place[: len(part)] = part

    def tree(self) -> Iterator[tuple[int, int, float]]:
        """A minimum spanning tree as (row, parent, distance), parents first;
        the first row is its own parent."""
        near, parent = np.full(len(self.ids), np.inf), np.zeros(len(self.ids), int)
        row, left = 0, np.ones(len(self.ids), bool)
        for _ in self.ids:
            left[row] = False
            yield row, parent[row], near[row]
            apart = np.linalg.norm(self.vectors - self.vectors[row], axis=1)
            closer = left & (apart < near)
            near[closer], parent[closer] = apart[closer], row
            rest = np.flatnonzero(left)
            if len(rest):
                row = rest[near[rest].argmin()]


def rescored(anchors: Rows, rows: Rows, overlaps: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the candidates that ``overlaps(anchor, low, high)``
    leaves, given bounds on all scores, and their exact scores."""
    norms = np.linalg.norm(rows.vectors, axis=1) * (1 + 1e-9)
    bounds = {}
    for anchor, parent, distance in anchors.tree():
        if parent in bounds:
            low, high = bounds[parent]
            low, high = low - distance * norms - 1e-6, high + distance * norms + 1e-6
        else:
            low = high = rows.vectors @ anchors.vectors[anchor]
        chosen = np.flatnonzero(overlaps(anchor, low, high))
        # Many rows are scored faster where they lie than copied first.
        if 8 * len(chosen) > len(norms):
            exact = (rows.vectors @ anchors.vectors[anchor])[chosen]
        else:
            exact = rows.vectors[chosen] @ anchors.vectors[anchor]
        low, high = low.copy(), high.copy()
        low[chosen] = high[chosen] = exact
        bounds[anchor] = low, high
        yield anchor, chosen, exact


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by the smaller id."""
    if len(scores) > count:
        enough = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return enough[np.lexsort((ids[enough], -scores[enough]))[:count]]
    return np.lexsort((ids, -scores))


def nearest_alike(anchors: Rows, rows: Rows, count: int) -> Iterator[tuple[int, int, int, int]]:
    """For each anchor the best other rows of its label: (anchor, 0, id, score)."""
    alike = lambda a: (rows.labels == anchors.labels[a]) & (rows.ids != anchors.ids[a])

    def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = alike(anchor)
        sure = low[same]
        return same & (high >= np.partition(sure, -count)[-count]) if len(sure) > count else same

    for anchor, chosen, exact in rescored(anchors, rows, overlaps):
        for i in _first(exact, rows.ids[chosen], count):
            yield anchors.ids[anchor], 0, rows.ids[chosen[i]], int(exact[i])


def nearest_within(anchors: Rows, rows: Rows, count: int, window: tuple[int, int]) -> Iterator[tuple[int, int, int, int]]:
    """For each anchor and positive the best rows of other labels whose score
    is within ``window``, in percent of the positive's: (anchor, positive, id, score)."""
    least, most = window

    def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(low), bool)
        for score in anchors.scores[anchor]:
            wanted |= (100 * high >= least * score) & (100 * low <= most * score)
        return wanted & (rows.labels != anchors.labels[anchor])

    for anchor, chosen, exact in rescored(anchors, rows, overlaps):
        for positive, score in enumerate(anchors.scores[anchor]):
            inside = np.flatnonzero((100 * exact >= least * score) & (100 * exact <= most * score))
            for i in _first(exact[inside], rows.ids[chosen[inside]], count):
                yield anchors.ids[anchor], positive, rows.ids[chosen[inside[i]]], int(exact[inside[i]])


def _packed(df: DataFrame, order: list[str], rows: int, name: str) -> DataFrame:
    """Rows in runs of at most ``rows``, numbered as ``name``."""
    placed = ranked(df.withColumn("all", F.lit(0)), "all", order)
    fields = F.struct("id", "label", "vector", F.coalesce("scores", F.array()).alias("scores"))
    return placed.groupBy(F.expr(f"at div {rows}").alias(name)).agg(F.collect_list(fields).cast(ROWS).alias(name + "_rows"))


def _compared(anchors: DataFrame, slices: DataFrame, search: Callable) -> DataFrame:
    """What ``search`` finds for every tree of anchors in every slice.

    Both sides grow with the table, and their sizes are easily underrated, so
    neither may be sent whole through the driver to every task."""
    last = slices.agg(F.max("slice")).first()[0]
    every = anchors.select("tree_rows", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last or 0).cast("bigint"))).alias("slice"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                trees, rows = (batch[c][i].values for c in ("tree_rows", "slice_rows"))
                anchors = Rows(trees)
                rows = Rows(rows, anchors.vectors.shape[1])
                anchors = Rows(trees, rows.vectors.shape[1])
                columns = np.array(list(search(anchors, rows)), np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "positive", "id", "score"])

    return every.join(slices.hint("merge"), "slice").select("tree_rows", "slice_rows").mapInArrow(found, "anchor bigint, positive bigint, id bigint, score bigint")


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)


def hard_negatives(df: DataFrame, key: Column, label: Column, vector: Column, anchor: Column,
                   positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each row where ``anchor`` holds, its best ``positives`` of the same
    label, and for each of these the best ``negatives`` of other labels whose
    score is within ``window``, in percent of the positive's score.

    Scores are inner products in steps of 1/256; ties go to the smaller key.
    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Rows with a null key, label or vector,
    or a component that is null or not finite, take no part.  Vectors that
    lack components count as zero there.  Repeated rows can each be chosen; a
    repeated anchor counts once, with the least of its labels and vectors."""
    rows = df.select(key.cast("bigint").alias("id"), label.cast("int").alias("label"), whole_components(vector).alias("vector"),
                     F.lit(None).cast("array<bigint>").alias("scores"), F.coalesce(anchor, F.lit(False)).alias("asks"))
    rows = rows.filter("id is not null and label is not null and vector is not null")
    slices = _packed(rows, ["id"], SLICE_ROWS, "slice").checkpoint()
    asking = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*", F.lit(None).cast("array<bigint>").alias("scores"))
    trees = _packed(asking, ["label", "id"], TREE_ROWS, "tree")
    alike = _best(_compared(trees, slices, lambda a, r: nearest_alike(a, r, positives)), positives)
    alike = alike.select("anchor", (F.col("place") - 1).cast("bigint").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    scores = alike.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("positive", "positive_score")))["positive_score"].alias("scores"))
    trees = _packed(asking.drop("scores").join(scores.hint("merge"), "id"), ["label", "id"], TREE_ROWS, "tree")
    others = _best(_compared(trees, slices, lambda a, r: nearest_within(a, r, negatives, window)), negatives)
    return others.join(alike.hint("merge"), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
