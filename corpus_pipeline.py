"""Clean a corpus and pack it for training.

Each stage takes the documents that the stage before it wrote; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.llm import decontaminate, packing, quality, secret_scan, simhash
from eventframes.session import checkpoint_root, work_dir
from eventframes.sources.tables import load


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like prose."""
    counted = quality.text_counts(docs.withColumn("_counted", F.col("text")), "_counted")
    return quality.judged(counted).filter("kept").select(docs.columns)


def unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    least id.

    Rows are told apart by a number of their own: ids may be missing or
    repeated.  A row without an id stays only if no other of its group has one."""
    checkpoint_root(spark)
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = simhash.near_duplicates(rows, order, F.col("text"))
    dropped = groups.filter("component < key").select(F.col("key.row").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = load(spark, sf_dir, "benchmark").select("item_id", "text")
    return decontaminate.without_items(docs, F.col("text"), items)


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text."""
    texts = docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", readable),
    ("near duplicates", unique),
    ("decontamination", uncontaminated),
    ("secret scans", masked),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder.

    Each stage's result is a table in the shared work folder, so a lost
    executor costs no more than its own stage's tasks."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = load(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
