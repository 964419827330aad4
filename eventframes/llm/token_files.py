"""Count the tokens of each document in flat token files.

Such files are plain arrays of 16-bit ids in which one id ends a document;
nothing says where documents begin.  Blocks of a file are searched for that
id on their own, and a prefix scan over the blocks tells each where the
document it starts in began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventframes.llm.tokens import ID_TYPE

BLOCK_BYTES = 1 << 25


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return FileSystem.from_uri(path)


def _searched(batches: Iterator[pa.RecordBatch], end_id: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, block in zip(batch["path"].to_pylist(), batch["block"].to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                data = file.read_at(block_bytes, block * block_bytes)
            ids = np.frombuffer(data[: len(data) - len(data) % ID_TYPE.itemsize], ID_TYPE)
            first = block * block_bytes // ID_TYPE.itemsize
            found = pa.array([np.flatnonzero(ids == end_id) + first], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block]), pa.array([first + len(ids)]), found], ["path", "block", "size", "ends"])


def document_lengths(files: DataFrame, end_id: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents in token files, given as rows of ``path`` and ``length``
    in bytes (as the ``binaryFile`` source lists them).

    Returns ``path``, ``document`` (its number in the file, from 0),
    ``start`` and ``tokens`` without the end id, and ``ended``: false for
    tokens after the last end id, which are a document of their own.  An odd
    last byte is ignored, and empty files have no documents.
    ``block_bytes`` must be even."""
    last = F.greatest(F.expr(f"(length - 1) div {block_bytes}"), F.lit(0))
    blocks = files.filter("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    searched = blocks.repartition("path", "block").mapInArrow(
        lambda batches: _searched(batches, end_id, block_bytes), "path string, block bigint, size bigint, ends array<bigint>")
    file = Window.partitionBy("path").orderBy("block")
    earlier = file.rowsBetween(Window.unboundedPreceding, -1)
    # Each block learns how many documents ended before it, and where.
    stitched = searched.select(
        "path", "ends",
        F.when(F.lead("block").over(file).isNull(), F.col("size")).alias("size"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.get("ends", F.size("ends") - 1)).over(earlier) + 1, F.lit(0)).alias("begun"),
    )
    open_end = F.coalesce(F.array_max("ends") + 1, "begun") < F.col("size")
    cuts = stitched.withColumn("cuts", F.when(open_end, F.array_append("ends", F.col("size"))).otherwise(F.col("ends")))
    rows = cuts.select("path", "before", "begun", "cuts", "size", F.posexplode("cuts").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("begun")).otherwise(F.get("cuts", F.greatest(F.col("i") - 1, F.lit(0))) + 1)
    return rows.select(
        "path", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("tokens"),
        F.coalesce(F.col("end") < F.col("size"), F.lit(True)).alias("ended"))
