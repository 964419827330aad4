"""Input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventframes.model import ENVELOPE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` is stored in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file, in any store that
    Spark reads.  A missing path is an error."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        raise FileNotFoundError(path)
    return store.getFileStatus(where).isDirectory()


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    The message log is read with the declared envelope schema, never an
    inferred one."""
    reader = spark.read
    if name == "topic_messages":
        reader = reader.schema(ENVELOPE_SCHEMA)
    return reader.parquet(table_path(folder, name))


def follow(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of the files it has and those added later."""
    path, reader = table_path(folder, name), spark.readStream.schema(load(spark, folder, name).schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    where, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(where)


def finished(spark: SparkSession, folder: str, names: str = "*") -> list[str]:
    """The folders in ``folder`` that match a pattern and were written to the
    end, by name.  Spark marks a folder once all its files are in place, so
    what a stopped write left behind is never among them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{names}/_SUCCESS")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(mark.getPath().getParent().toString() for mark in store.globStatus(path) or [])
