from datetime import datetime, timedelta

from eventframes.sources.topics import TopicSource, read_topic
from eventframes.streaming.dedup import dedup_stream

T0 = datetime(2024, 3, 1, 0, 0, 0)


def _rows(spark, rows):
    # Messages made up for the test: (key, partition, offset, minutes after T0).
    data = [(None if k is None else k.encode(), b"v", "t", p, o, T0 + timedelta(minutes=m), 0) for k, p, o, m in rows]
    return spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def _kept(spark, folder, *batches):
    """What the stream keeps when each batch arrives as a file of its own."""
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.mode("append").parquet(f"{folder}/log")
        src = TopicSource(path=f"{folder}/log", max_files_per_trigger=1)
        got = dedup_stream(spark, read_topic(spark, src, stream=True), f"{folder}/out", f"{folder}/checkpoint")
    return sorted(((None if r.key is None else r.key.decode(), r.partition, r.offset) for r in got.collect()), key=lambda r: (r[0] or "", r))


def test_first_copy_in_position_order_is_kept(spark, tmp_path):
    batch = _rows(spark, [("a", 5, 1, 0), ("a", 3, 9, 1), ("a", 3, 9, 1), ("b", 1, 1, 0), (None, 0, 1, 0), (None, 0, 2, 0)])
    assert _kept(spark, tmp_path, batch) == [(None, 0, 1), (None, 0, 2), ("a", 3, 9), ("b", 1, 1)]


def test_copies_of_one_batch_are_parted_by_time(spark, tmp_path):
    batch = _rows(spark, [
        ("far", 5, 1, 0), ("far", 1, 1, 180),
        ("near", 5, 2, 0), ("near", 1, 2, 10),
        # The one kept of the first ten minutes is two minutes before the next copy.
        ("chain", 5, 3, 0), ("chain", 1, 3, 9), ("chain", 0, 3, 11), ("chain", 0, 4, 40),
    ])
    assert _kept(spark, tmp_path, batch) == [("chain", 0, 4), ("chain", 1, 3), ("far", 1, 1), ("far", 5, 1), ("near", 1, 2)]


def test_copies_in_later_batches_are_dropped_within_the_horizon(spark, tmp_path):
    batches = [
        [("a", 0, 1, 0), ("b", 0, 2, 0), (None, 0, 3, 5), ("c", 0, 4, 100)],
        [("a", 1, 1, 9), ("b", 1, 2, 11), (None, 0, 3, 5), ("d", 1, 3, 200)],
        # Redelivered long after newer messages, with the first create time.
        [("a", 2, 1, 0), ("c", 2, 2, 100), (None, 0, 3, 5), (None, 2, 3, 5)],
    ]
    assert _kept(spark, tmp_path, *[_rows(spark, b) for b in batches]) == [
        (None, 0, 3), (None, 2, 3), ("a", 0, 1), ("b", 0, 2), ("b", 1, 2), ("c", 0, 4), ("d", 1, 3)]
