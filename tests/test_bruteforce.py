"""Jobs checked row by row against plain-Python statements of their rules."""

import math

import pytest

from eventframes.jobs import codec_jobs, ingest_jobs
from eventframes.sources import tables
from tests.rules import contract_labels, json_text_fields, quarantine_reason
from tests.conftest import tables_in

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_json_contract_check(spark, data_root, folder_name):
    folder = tables_in(data_root, folder_name)
    bodies = {r.payload_id: r.body for r in tables.load(spark, folder, "raw_payloads").collect()}
    out = codec_jobs.json_contract_check(spark, folder).collect()
    assert len(out) == len(bodies)
    bad = [(r.payload_id, r.violations, contract_labels(bodies[r.payload_id])) for r in out
           if list(r.violations) != contract_labels(bodies[r.payload_id]) or r.valid != (not r.violations)]
    assert not bad, bad[:5]


def _text_matches(got, want):
    if want is None:
        return got is None
    if isinstance(want, bool):
        return got == ("true" if want else "false")
    if isinstance(want, (int, float)):
        try:
            g = float(got)
        except (TypeError, ValueError):
            return False
        return (math.isnan(g) and math.isnan(want)) or g == float(want)
    if isinstance(want, str):
        return got == want
    return got is not None


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_json_decode(spark, data_root, folder_name):
    folder = tables_in(data_root, folder_name)
    msgs = {(r.partition, r.offset): r.value for r in
            tables.load(spark, folder, "topic_messages").filter("topic = 'readings_json'").collect()}
    bad = []
    for r in codec_jobs.json_decode(spark, folder).collect():
        want = json_text_fields(msgs[(r.partition, r.offset)])
        got = (r.sensor_id, r.sensor_type, r.sensor_reading)
        if want is None:
            ok = got == (None, None, None)
        else:
            ok = all(_text_matches(g, w) for g, w in zip(got, want))
        if not ok:
            bad.append((r.partition, r.offset, got, want))
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_ingest_quarantine(spark, data_root, folder_name):
    folder = tables_in(data_root, folder_name)
    msgs = {(r.topic, r.partition, r.offset): r.value for r in tables.load(spark, folder, "topic_messages").collect()}
    out = ingest_jobs.ingest_quarantine(spark, folder).collect()
    assert len(out) == len(msgs)
    bad = [(k, r.reason, quarantine_reason(k[0], v)) for r in out
           for k, v in [((r.topic, r.partition, r.offset), msgs[(r.topic, r.partition, r.offset)])]
           if r.reason != quarantine_reason(k[0], v)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_readings_exactly_once(spark, data_root, folder_name):
    from tests.rules import avro_record, json_record

    folder = tables_in(data_root, folder_name)
    sent = {}
    for r in tables.load(spark, folder, "send_log").collect():
        sent.setdefault((r.topic, r.key), r.reading_id)
    best = {}
    for r in tables.load(spark, folder, "topic_messages").collect():
        if quarantine_reason(r.topic, r.value) is not None or r.key is None:
            continue
        if r.topic == "readings_json":
            key = bytes(r.key).decode("utf-8", errors="replace")
        else:
            k = bytes(r.key)
            n = k[5] // 2 if len(k) > 5 and k[5] < 128 and k[5] % 2 == 0 else None
            if n is None or len(k) < 6 + n:
                continue
            key = k[6:6 + n].decode("utf-8", errors="replace")
        pos = (r.partition, r.offset)
        cur = best.get((r.topic, key))
        if cur is None or pos < cur[0]:
            rec = json_record(r.value) if r.topic == "readings_json" else avro_record(r.value)
            best[(r.topic, key)] = (pos, rec)
    out = ingest_jobs.readings_exactly_once(spark, folder).collect()
    assert len(out) == len(best)
    for r in out:
        pos, rec = best[(r.topic, r.key)]
        assert (r.partition, r.offset) == pos
        assert r.reading_id == sent.get((r.topic, r.key))
        assert (r.sensor_id, r.sensor_type, r.event_timestamp) == (rec[0], rec[1], rec[3])


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_avro_encode(spark, data_root, folder_name):
    from tests.rules import avro_value

    folder = tables_in(data_root, folder_name)
    recs = {r.reading_id: r for r in tables.load(spark, folder, "sensor_readings").collect()}
    bad = []
    for r in codec_jobs.avro_encode(spark, folder).collect():
        s = recs[r.reading_id]
        want = avro_value(s.sensor_id, s.sensor_type, s.sensor_reading, s.event_timestamp)
        got = None if r.value is None else bytes(r.value)
        if want is not None and s.sensor_reading != s.sensor_reading:
            ok = got is not None and got[:-len(want)] == b"" and len(got) == len(want)
        else:
            ok = got == want
        if not ok:
            bad.append((r.reading_id, got, want))
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_json_encode(spark, data_root, folder_name):
    import json

    folder = tables_in(data_root, folder_name)
    recs = {r.reading_id: r for r in tables.load(spark, folder, "sensor_readings").collect()}
    bad = []
    for r in codec_jobs.json_encode(spark, folder).collect():
        s = recs[r.reading_id]
        v = bytes(r.value)
        assert v[:5] == b"\x00\x00\x00\x00\x03"
        doc = json.loads(v[5:].decode("utf-8"))
        for f in ("sensor_id", "sensor_type", "sensor_reading", "event_timestamp"):
            src, got = getattr(s, f), doc.get(f)
            if f == "sensor_reading" and isinstance(got, str):
                got = float(got)
            if isinstance(src, float) and src != src:
                ok = isinstance(got, float) and got != got
            else:
                ok = got == src
            if not ok:
                bad.append((r.reading_id, f, src, got))
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_delivery_and_dead_letter_summaries(spark, data_root, folder_name):
    from collections import Counter, defaultdict

    from eventframes.jobs import reading_jobs

    folder = tables_in(data_root, folder_name)
    msgs = {}
    for r in tables.load(spark, folder, "topic_messages").collect():
        msgs[(r.topic, r.partition, r.offset)] = r
    # dead letters: per (topic, reason) counts and shares of distinct messages
    per_topic = Counter(t for t, _, _ in msgs)
    dead = Counter((k[0], quarantine_reason(k[0], m.value)) for k, m in msgs.items())
    got = {(r.topic, r.reason): (r.messages, r.share) for r in ingest_jobs.dead_letter_summary(spark, folder).collect()}
    want = {k: (n, n / per_topic[k[0]]) for k, n in dead.items() if k[1] is not None}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12
    # delivery summary from the delivery report rows
    rep = reading_jobs.delivery_report(spark, folder).collect()
    summary = {r.topic: r for r in reading_jobs.delivery_summary(spark, folder).collect()}
    by_topic = defaultdict(list)
    for r in rep:
        by_topic[r.topic].append(r)
    for topic, rows in by_topic.items():
        s = summary[topic]
        assert s.keys == len(rows)
        assert s.retried == sum(r.attempts > 1 for r in rows)
        assert s.lost == sum(not r.delivered for r in rows)
        assert s.duplicated == sum(r.copies > 1 for r in rows)
    sent_keys = {(r.topic, r.key) for r in tables.load(spark, folder, "send_log").collect()}
    foreign = Counter()
    for (topic, _, _), m in msgs.items():
        text = None
        if m.key is not None:
            k = bytes(m.key)
            if topic == "readings_json":
                text = k.decode("utf-8", errors="replace")
            else:
                n = k[5] // 2 if len(k) > 5 and k[5] < 128 and k[5] % 2 == 0 else None
                text = k[6:6 + n].decode("utf-8", errors="replace") if n is not None and len(k) >= 6 + n else None
        if text is None or (topic, text) not in sent_keys:
            foreign[topic] += 1
    for topic, s in summary.items():
        assert s.foreign_messages == foreign[topic], topic
