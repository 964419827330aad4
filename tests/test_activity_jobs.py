"""Active sensors, traffic and silence, against plain-Python versions of their rules."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from eventframes.operators.timeline import open_spans
from eventframes.operators.traffic import by_every_grouping, merged_counts, traffic_counts
from tests.conftest import tables_in

T0 = datetime(2024, 3, 1)
DAY = timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return tables_in(data_root, request.param)


def periods(spans):
    """Active spans between each two moments at which their number changes."""
    change = defaultdict(int)
    for start, end in spans:
        change[start] += 1
        change[end] -= 1
    times = sorted(t for t, by in change.items() if by)
    active, found = 0, []
    for at, until in zip(times, times[1:]):
        active += change[at]
        found.append((at, until, active))
    return found


def test_timeline_of_odd_spans(spark):
    at = lambda m: None if m is None else T0 + timedelta(minutes=m)
    # One ends as another starts; two are equal; a gap of a day; no length; unknown ends.
    spans = [(0, 30), (30, 50), (40, 45), (40, 45), (2000, 2001), (7, 7), (None, 9), (3, None)]
    df = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "s timestamp, e timestamp")
    got = sorted(tuple(r) for r in open_spans(df, F.col("s"), F.col("e")).collect())
    assert got == [(at(0), at(40), 1), (at(40), at(45), 3), (at(45), at(50), 1), (at(50), at(2000), 0), (at(2000), at(2001), 1)]
    assert open_spans(df.limit(0), F.col("s"), F.col("e")).count() == 0


def test_sensors_of_several_days_count_once(spark):
    rows = [("t", T0 + d * DAY, "a", s) for d in range(3) for s in range(500)] + [("t", None, None, None)]
    df = spark.createDataFrame(rows, "topic string, event_timestamp timestamp, sensor_type string, sensor_id int")
    stored = [traffic_counts(df.filter(F.col("sensor_id") % 2 == part)) for part in (0, 1)]
    span = merged_counts(stored[0].unionByName(stored[1])).filter(F.col("day") < F.lit("2024-03-03").cast("date"))
    total = by_every_grouping(span).filter("level = ''").first()
    assert total.readings == 1000 and abs(total.sensors - 500) <= 25


def silences(messages):
    """Silences of over a day, as known at the latest message."""
    times, found = defaultdict(set), set()
    for sensor, at in messages:
        times[sensor].add(at)
    latest = max(at for _, at in messages)
    for sensor, seen in times.items():
        order = sorted(seen)
        for last, following in zip(order, [*order[1:], None]):
            if last + DAY < (following or latest):
                found.add((sensor, last, last + DAY, following))
    return found
