"""Reports over the exactly-once readings, checked against plain-Python
computations over the same readings."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from eventframes.jobs import common
from eventframes.jobs import reading_jobs
from tests.compare import assert_same
from tests.conftest import tables_in

FOLDERS = ["sf0.01", "odd"]


def norm(t):
    return None if t is None else t.strip().lower()


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = tables_in(data_root, request.param)
    rows = common.readings(spark, folder).collect()
    return folder, rows


def test_stats_by_type(spark, case):
    folder, rows = case
    groups = defaultdict(list)
    for r in rows:
        groups[(r.topic, norm(r.sensor_type))].append(r)
    want = []
    for (topic, t), rs in groups.items():
        xs = [r.sensor_reading for r in rs if finite(r.sensor_reading)]
        want.append((topic, t, len(rs), len(rs) - len(xs),
                     statistics.fmean(xs) if xs else None,
                     statistics.stdev(xs) if len(xs) > 1 else None,
                     min(xs) if xs else None, max(xs) if xs else None,
                     len({r.sensor_id for r in rs if r.sensor_id is not None})))
    assert_same(reading_jobs.reading_stats_by_type(spark, folder).collect(), want)


def test_histogram(spark, case):
    folder, rows = case
    c = Counter((norm(r.sensor_type), 5.0 * math.floor(r.sensor_reading / 5)) for r in rows if finite(r.sensor_reading))
    assert_same(reading_jobs.reading_histogram(spark, folder).collect(), [(t, b, n) for (t, b), n in c.items()])


def test_top_sensors(spark, case):
    folder, rows = case
    c = Counter(r.sensor_id for r in rows if r.sensor_id is not None)
    total = sum(c.values())
    top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, s, n, n / total) for i, (s, n) in enumerate(top)]
    got = reading_jobs.top_sensors(spark, folder).orderBy("rank").collect()
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert all(abs(g.share - w[3]) < 1e-12 for g, w in zip(got, want))


def test_distinct_sensors_hourly_bounds(spark, case):
    folder, rows = case
    per = defaultdict(list)
    for r in rows:
        if r.sensor_id is not None and r.event_timestamp is not None:
            per[r.event_timestamp.replace(minute=0, second=0, microsecond=0)].append(r.sensor_id)
    got = {r.hour: r for r in reading_jobs.approx_distinct_sensors_hourly(spark, folder).collect()}
    assert set(got) == set(per)
    within5 = 0
    for h, ids in per.items():
        exact = len(set(ids))
        g = got[h]
        assert g.readings == len(ids) and g.sensors_estimate <= g.readings
        err = abs(g.sensors_estimate - exact) / exact
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(per)


def test_reading_quantiles_ranks(spark, case):
    folder, rows = case
    per = defaultdict(list)
    for r in rows:
        if finite(r.sensor_reading):
            per[norm(r.sensor_type)].append(r.sensor_reading)
    for g in reading_jobs.approx_reading_quantiles(spark, folder).collect():
        xs = sorted(per[g.type])
        n = len(xs)
        assert g.readings == n
        for q, v in ((0.01, g.p01), (0.5, g.p50), (0.99, g.p99)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n), (g.type, q)


def test_daily_drift(spark, case):
    folder, rows = case
    per = defaultdict(list)
    for r in rows:
        if r.sensor_id is not None and r.event_timestamp is not None and finite(r.sensor_reading):
            per[(r.sensor_id, r.event_timestamp.date())].append(r.sensor_reading)
    days = defaultdict(list)
    for (s, d) in per:
        days[s].append(d)
    want = []
    for (s, d), xs in per.items():
        earlier = [e for e in days[s] if e < d]
        p = max(earlier) if earlier else None
        m = statistics.fmean(xs)
        want.append((s, d, len(xs), m, p, None if p is None else m - statistics.fmean(per[(s, p)])))
    assert_same(reading_jobs.daily_sensor_drift(spark, folder).collect(), want)


def test_hourly_gapfill(spark, case):
    folder, rows = case
    per = defaultdict(list)
    for r in rows:
        if r.sensor_id is not None and r.event_timestamp is not None and finite(r.sensor_reading):
            per[(r.sensor_id, r.event_timestamp.replace(minute=0, second=0, microsecond=0))].append(r.sensor_reading)
    hours = defaultdict(list)
    for (s, h) in per:
        hours[s].append(h)
    want = []
    for s, hs in hours.items():
        h, last, value = min(hs), max(hs), None
        while h <= last:
            xs = per.get((s, h))
            if xs:
                value = statistics.fmean(xs)
            want.append((s, h, bool(xs), len(xs) if xs else 0, value))
            h += timedelta(hours=1)
    assert_same(reading_jobs.sensor_hourly_gapfill(spark, folder).collect(), want)


def test_silent_gaps(spark, case):
    folder, rows = case
    per = defaultdict(set)
    for r in rows:
        if r.sensor_id is not None and r.event_timestamp is not None:
            per[r.sensor_id].add(r.event_timestamp)
    want = []
    for s, ts in per.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            ms = round((b - a).total_seconds() * 1000)
            if ms > 3_600_000:
                want.append((s, a, b, ms))
    assert_same(reading_jobs.silent_sensor_gaps(spark, folder).collect(), want)


def _lag_rows(rows):
    for r in rows:
        if r.event_timestamp is not None:
            yield r.topic, round((r.message_timestamp - r.event_timestamp).total_seconds() * 1000)


def _bucket(lag):
    for name, hi in (("negative", 0), ("under_1s", 1_000), ("1s_to_1m", 60_000), ("1m_to_1h", 3_600_000), ("1h_to_1d", 86_400_000)):
        if lag < hi:
            return name
    return "1d_or_more"


def test_late_arrivals_and_latency(spark, case):
    folder, rows = case
    groups = defaultdict(list)
    per_topic = defaultdict(list)
    for topic, lag in _lag_rows(rows):
        groups[(topic, _bucket(lag))].append(lag)
        per_topic[topic].append(lag)
    want = [(t, b, len(v), max(v)) for (t, b), v in groups.items()]
    assert_same(reading_jobs.late_arrival_report(spark, folder).collect(), want)
    for g in reading_jobs.latency_quantiles(spark, folder).collect():
        lags = sorted(per_topic[g.topic])
        n = len(lags)
        assert g.messages == n and g.max_lag_ms == lags[-1]
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.005 * n)


def test_zscore_anomalies(spark, case):
    folder, rows = case
    per = defaultdict(list)
    usable = [r for r in rows if finite(r.sensor_reading) and r.sensor_type is not None]
    for r in usable:
        per[norm(r.sensor_type)].append(r.sensor_reading)
    model = {t: (statistics.fmean(xs), statistics.pstdev(xs)) for t, xs in per.items()}
    want = []
    for r in usable:
        m, sd = model[norm(r.sensor_type)]
        if sd > 0 and abs(r.sensor_reading - m) > 4 * sd:
            want.append((r.topic, r.key, r.sensor_id, norm(r.sensor_type), r.sensor_reading, m, sd, (r.sensor_reading - m) / sd))
    assert_same(reading_jobs.reading_zscore_anomalies(spark, folder).collect(), want)


def test_robust_baseline(spark, case):
    folder, rows = case
    per = defaultdict(list)
    for r in rows:
        if finite(r.sensor_reading) and r.sensor_type is not None:
            per[norm(r.sensor_type)].append(r.sensor_reading)
    want = []
    for t, xs in per.items():
        s, rounds = list(xs), 0
        while True:
            m, sd = statistics.fmean(s), statistics.pstdev(s)
            if sd == 0:
                break
            keep = [x for x in s if abs(x - m) <= 3 * sd]
            if len(keep) == len(s):
                break
            s, rounds = keep, rounds + 1
        want.append((t, statistics.fmean(s), statistics.pstdev(s), len(s), len(xs) - len(s), rounds))
    assert_same(reading_jobs.robust_sensor_baseline(spark, folder).collect(), want)


def test_sensor_delivery_loss(spark, case):
    from eventframes.sources import tables

    folder, rows = case
    sensor = {}
    for r in tables.load(spark, folder, "sensor_readings").collect():
        if r.sensor_id is not None:
            sensor.setdefault(r.reading_id, r.sensor_id)
        else:
            sensor.setdefault(r.reading_id, None)
    sent = {(r.topic, r.reading_id) for r in tables.load(spark, folder, "send_log").collect()}
    arrived = {(r.topic, r.reading_id) for r in rows if r.reading_id is not None}
    per = defaultdict(lambda: [0, 0])
    for key in sent:
        s = sensor.get(key[1])
        per[s][0] += 1
        per[s][1] += key in arrived
    want = [(s, n, d, n - d, (n - d) / n) for s, (n, d) in per.items()]
    assert_same(reading_jobs.sensor_delivery_loss(spark, folder).collect(), want)
