"""Send attempts that no message answers, found by streams."""
from datetime import datetime, timedelta

import pytest
from eventframes.model import AVRO_TOPIC
from eventframes.session import work_dir
from eventframes.streaming.answers import CLOCK, tick, unanswered
from eventframes.streaming.sinks import start_append

LIMIT, LATENESS = timedelta(minutes=10), timedelta(minutes=1)
T0 = datetime(2024, 3, 1)


def key_text(message):
    """The text of a message key: an Avro string behind a header, or plain."""
    key = message.key
    if key is None:
        return None
    if message.topic != AVRO_TOPIC:
        return bytes(key).decode(errors="replace")
    size = key[5] >> 1 if len(key) > 5 and key[5] < 128 and not key[5] & 1 else None
    return bytes(key[6 : 6 + size]).decode(errors="replace") if size is not None and len(key) >= 6 + size else None


def test_reports_while_the_streams_run_and_forgets_what_is_old(spark):
    # Sends and messages made up for the test: one of three sends gets lost.
    run = work_dir(spark, "t_answers")
    at = lambda minute: T0 + timedelta(minutes=minute)
    kinds = {"sends": "key string, attempt int, topic string, sent_at timestamp", "messages": "topic string, key_text string, timestamp timestamp"}
    lost = lambda n: n % 3 == 0

    def add(name, numbers):
        rows = [(f"k{n}", 1, "t", at(n)) if name == "sends" else ("t", f"k{n}", at(n + 10)) for n in numbers if name == "sends" or not lost(n)]
        spark.createDataFrame(rows, kinds[name]).coalesce(1).write.mode("append").parquet(f"{run}/{name}")

    def watch():
        streams = [spark.readStream.schema(kinds[name]).parquet(f"{run}/{name}") for name in kinds]
        query = start_append(unanswered(*streams, spark.readStream.schema(CLOCK).parquet(f"{run}/clock"), LIMIT, LATENESS), f"{run}/out", f"{run}/checkpoint")
        query.awaitTermination()
        kept = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators]
        return {int(r.key[1:]) for r in spark.read.parquet(f"{run}/out").collect()}, kept[-1]

    tick(spark, f"{run}/clock")
    # Sends run ahead of the messages, which decide what can be known.
    add("sends", range(0, 200))
    add("messages", range(0, 100))
    found, _ = watch()
    assert found <= set(filter(lost, range(100))) and set(filter(lost, range(80))) <= found
    add("sends", range(200, 210))
    add("messages", range(100, 210))
    found, kept = watch()
    assert set(filter(lost, range(190))) <= found and kept < 100
    tick(spark, f"{run}/clock", at(300))
    assert watch()[0] == set(filter(lost, range(210)))
