"""Deal rows into shards that all have the mixture of the whole corpus.

Rows of each source are shuffled by a seeded hash and ranked; a row's place
in the corpus is its rank divided by the size of its source.  Cutting that
order into equal runs gives every shard each source's share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.llm.ordering import SLICES, hash_slice, running_total
from eventframes.sources.tables import load


def interleaved_shards(df: DataFrame, source: Column, key: Column, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard,
    gapless from 0) to every row.

    Shards differ by at most one row, and a source's rows in a shard from
    its share by at most as many as there are sources.  ``key`` seeds the shuffle; rows
    with equal keys are ordered by their other columns, so only identical
    rows can change places between runs.  A null source is a source of its
    own.  Columns named shard or slot are replaced."""
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), source.alias("source"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
    )
    order = [F.col("draw"), F.xxhash64("row")]
    ranked = running_total(rows, ["source"], hash_slice(F.col("draw")), order, F.lit(1))
    placed = ranked.select("row", "source", "draw", ((F.col("before") + 0.5) / F.col("total")).alias("place"), F.lit(0).alias("all"))
    slices = F.floor(F.col("place") * SLICES).cast("int")
    order = [F.col("place"), F.col("source"), *order]
    dealt = running_total(placed, ["all"], slices, order, F.lit(1))
    shard = F.expr(f"before * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("before") - first).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place in it, with the size and checksum of
    its text for checking what was written.  Row counts are kept equal."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(rows, F.col("source"), F.col("doc_id"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
