"""A table that a stream appends to in small files, and its compaction.

A snapshot names the files that were replaced and those that replaced them.
New files are written first and count only once a later snapshot names them,
so a reader sees each row once at any moment, also after a stop half-way.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventframes.sources.tables import finished

TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class Archive:
    """The rows that a file sink appended to ``sink``, partitioned by the
    columns ``by``.  ``folder`` keeps compacted files and snapshots.

    Old files stay where they are; delete them when no reader needs them.
    One compaction may run at a time, while the stream goes on."""

    spark: SparkSession
    sink: str
    folder: str
    schema: StructType
    by: tuple[str, ...]

    def _snapshots(self) -> list[str]:
        return finished(self.spark, f"{self.folder}/snapshots")

    def _named(self) -> dict[str, bool]:
        """The files that the latest snapshot names, and whether they count.
        Like any file listing of Spark's, it is held by the driver."""
        last = self._snapshots()[-1:]
        return {r.file: r.counts for r in self.spark.read.parquet(*last).collect()} if last else {}

    def _files(self, path: str) -> list[str]:
        """The files of a folder that its writer finished, named as in a row's ``file``."""
        return self.spark.read.schema(self.schema).parquet(path).inputFiles()

    def read(self) -> DataFrame:
        """The rows, each with ``file``, the file it is in, and ``file_bytes``."""
        named = self._named()
        roots = {self.sink: [f for f in self._files(self.sink) if named.get(f, True)]}
        for file, counts in named.items():
            if counts:
                root = "/".join(file.split("/")[: -1 - len(self.by)])
                roots.setdefault(root, []).append(file)
        parts = [
            self.spark.read.schema(self.schema).option("basePath", unquote(root)).parquet(*map(unquote, files))
            .select(*self.schema.names, F.input_file_name().alias("file"), F.col("_metadata.file_size").alias("file_bytes"))
            for root, files in roots.items() if files
        ]
        empty = self.spark.createDataFrame([], self.schema).withColumns({"file": F.lit(""), "file_bytes": F.lit(0).cast("bigint")})
        return reduce(DataFrame.union, parts) if parts else empty

    def compact(self, target_bytes: int = TARGET_BYTES) -> int:
        """Rewrite the groups (equal values of ``by``) that have more than one
        file for each started ``target_bytes``; return how many files went.

        Groups are cut into as many parts as their size asks for, so a large
        one is written by many tasks.  As rewritten files may turn out smaller
        than their rows were before, this is repeated until no group is left."""
        gone = 0
        while True:
            rows = self.read()
            files = rows.select(*self.by, "file", "file_bytes").distinct().checkpoint()
            parts = F.ceil(F.sum("file_bytes") / target_bytes)
            crowded = files.groupBy(*self.by).agg(F.count("*").alias("_files"), parts.alias("_parts")).filter("_files > _parts")
            crowded = crowded.select(*[F.col(c).alias(f"_{c}") for c in self.by], "_parts")
            in_group = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.by])
            replaced = [r.file for r in files.join(crowded, in_group).select("file").collect()]
            if not replaced:
                return gone
            part = F.pmod(F.xxhash64(*[c for c in self.schema.names if c not in self.by]), "_parts")
            moved = rows.join(crowded, in_group).withColumn("_part", part).repartition(*self.by, "_part")
            written = f"{self.folder}/files/{uuid.uuid4().hex}"
            moved.select(*self.schema.names).write.partitionBy(*self.by).parquet(written)
            named = self._named() | dict.fromkeys(replaced, False) | dict.fromkeys(self._files(written), True)
            number = len(self._snapshots())
            snapshot = self.spark.createDataFrame(list(named.items()), "file string, counts boolean")
            snapshot.coalesce(1).write.parquet(f"{self.folder}/snapshots/{number:09d}-{uuid.uuid4().hex}")
            gone += len(replaced)
