"""Append-mode sinks with checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_append(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    trigger: str | dict = "availableNow",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    query_name: str | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start appending each micro-batch's new rows to ``path``, or to the sink
    that ``fmt`` and ``options`` name, such as a Kafka topic.

    Progress is kept in ``checkpoint``: a restart resumes where the last
    committed batch ended, and the file sink's own log keeps a batch that
    is replayed after a failure from being written twice.  ``trigger`` is
    ``"availableNow"`` (process what is there, then stop), ``"once"``, or a
    dict passed to ``DataStreamWriter.trigger`` such as
    ``{"processingTime": "10 seconds"}``."""
    w = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    w = w.options(**(options or {}))
    if path is not None:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    if trigger == "availableNow":
        w = w.trigger(availableNow=True)
    elif trigger == "once":
        w = w.trigger(once=True)
    elif isinstance(trigger, dict):
        w = w.trigger(**trigger)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait, however long it takes, until a query ends by itself
    (``availableNow``) or is stopped; raise its error if it failed."""
    query.awaitTermination()
