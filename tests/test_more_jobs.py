"""Raw-payload reports, transcodes, rekeying, heavy hitters and
reconciliation checked against plain-Python versions of their rules."""

import struct
from collections import Counter, defaultdict

import pytest

from eventframes.jobs import codec_jobs, reading_jobs
from eventframes.sources import tables
from tests.compare import assert_same
from tests.rules import avro_record, avro_value, contract_labels, json_record, quarantine_reason, same
from tests.conftest import tables_in

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return tables_in(data_root, request.param)


def test_payload_reports(spark, folder):
    raw = tables.load(spark, folder, "raw_payloads").collect()
    labels = {r.payload_id: contract_labels(r.body) for r in raw}
    first_seen = {}
    for r in raw:
        if r.body is not None:
            first_seen[r.body] = min(first_seen.get(r.body, r.received_at), r.received_at)
    groups = defaultdict(list)
    for r in raw:
        groups[r.source].append(r)
    want = []
    for src, rs in groups.items():
        bad = sum(1 for r in rs if labels[r.payload_id])
        rep = sum(1 for r in rs if r.body is not None and r.received_at > first_seen[r.body])
        want.append((src, len(rs), bad, bad / len(rs), min(r.received_at for r in rs), max(r.received_at for r in rs), rep))
    assert_same(reading_jobs.gateway_quality_report(spark, folder).collect(), want)
    per = defaultdict(list)
    for r in raw:
        for lab in labels[r.payload_id]:
            per[lab].append(r.payload_id)
    want = [(lab, len(ids), len(ids) / len(raw), min(ids)) for lab, ids in per.items()]
    assert_same(reading_jobs.contract_violation_summary(spark, folder).collect(), want)


def test_raw_payload_publish(spark, folder):
    raw = {r.payload_id: r for r in tables.load(spark, folder, "raw_payloads").collect()}
    out = codec_jobs.raw_payload_publish(spark, folder).collect()
    assert {r.payload_id for r in out} == {i for i, r in raw.items() if not contract_labels(r.body)}
    assert len({bytes(r.key) for r in out}) == len(out)
    for r in out:
        assert bytes(r.value) == b"\x00\x00\x00\x00\x03" + raw[r.payload_id].body.encode("utf-8")
        assert r.topic == "readings_json"


def _good(spark, folder, topic):
    msgs = {}
    for r in tables.load(spark, folder, "topic_messages").filter(f"topic = '{topic}'").collect():
        if quarantine_reason(topic, r.value) is None:
            msgs[(r.partition, r.offset)] = r
    return msgs


def test_avro_to_json_transcode(spark, folder):
    import json

    good = _good(spark, folder, "readings_avro")
    out = codec_jobs.avro_to_json_transcode(spark, folder).collect()
    assert {(r.source_partition, r.source_offset) for r in out} == set(good)
    for r in out:
        src = avro_record(good[(r.source_partition, r.source_offset)].value)
        v = bytes(r.value)
        assert v[:5] == b"\x00\x00\x00\x00\x03"
        doc = json.loads(v[5:].decode("utf-8"))
        reading = doc["sensor_reading"]
        reading = float(reading) if isinstance(reading, str) else reading
        assert doc["sensor_id"] == src[0] and doc["sensor_type"] == src[1] and same(float(reading), src[2])
        k = bytes(good[(r.source_partition, r.source_offset)].key or b"")
        n = k[5] // 2 if len(k) > 5 and k[5] < 128 and k[5] % 2 == 0 else None
        expect_key = k[6:6 + n] if n is not None and len(k) >= 6 + n else None
        assert (None if r.key is None else bytes(r.key)) == expect_key


def test_json_to_avro_transcode(spark, folder):
    good = _good(spark, folder, "readings_json")
    out = {(r.source_partition, r.source_offset): r for r in codec_jobs.json_to_avro_transcode(spark, folder).collect()}
    for pos, m in good.items():
        rec = json_record(m.value)
        ok = rec[3] is not None and m.key is not None
        ok = ok and (rec[2] != rec[2] or abs(rec[2]) == float("inf") or abs(rec[2]) <= 3.4028234663852886e38)
        assert (pos in out) == ok, pos
        if ok:
            ms = round((rec[3] - __import__("datetime").datetime(1970, 1, 1)).total_seconds() * 1000)
            want = avro_value(rec[0], rec[1], rec[2], ms)
            got = bytes(out[pos].value)
            assert got == want or (rec[2] != rec[2] and len(got) == len(want))
            key_text = bytes(m.key)
            assert bytes(out[pos].key) == b"\x00\x00\x00\x00\x02" + bytes([2 * len(key_text)]) + key_text


def test_rekey_by_sensor(spark, folder):
    out = codec_jobs.rekey_by_sensor(spark, folder).collect()
    good = _good(spark, folder, "readings_json")
    assert len(out) == len(good)
    part_of = {}
    for r in out:
        assert bytes(r.key) == str(r.sensor_id).encode()
        assert 0 <= r.partition < 8
        assert part_of.setdefault(r.sensor_id, r.partition) == r.partition


def test_heavy_sensors(spark, folder):
    seen = {}
    for r in tables.load(spark, folder, "topic_messages").collect():
        rec = json_record(r.value) if r.topic == "readings_json" else avro_record(r.value)
        seen[(r.topic, r.partition, r.offset)] = rec[0]
    c = Counter(v for v in seen.values() if v is not None)
    n = sum(c.values())
    got = {r.sensor_id: r for r in reading_jobs.approx_heavy_sensors(spark, folder).collect()}
    for s, k in c.items():
        if k >= 0.01 * n:
            assert s in got and abs(got[s].estimate - k) <= 0.001 * n
        if k < 0.005 * n:
            assert s not in got


def test_publish_reconciliation(spark, folder):
    recs = {}
    for r in tables.load(spark, folder, "sensor_readings").collect():
        recs.setdefault(r.reading_id, r)
    sent = tables.load(spark, folder, "send_log").collect()
    attempts = Counter((r.reading_id, r.topic) for r in sent)
    key_to_reading = {(r.topic, r.key): r.reading_id for r in sent}
    copies = defaultdict(set)
    match = defaultdict(lambda: True)
    for m in tables.load(spark, folder, "topic_messages").collect():
        if m.key is None:
            continue
        k = bytes(m.key)
        if m.topic == "readings_json":
            text = k.decode("utf-8", errors="replace")
        else:
            n = k[5] // 2 if len(k) > 5 and k[5] < 128 and k[5] % 2 == 0 else None
            if n is None or len(k) < 6 + n:
                continue
            text = k[6:6 + n].decode("utf-8", errors="replace")
        rid = key_to_reading.get((m.topic, text))
        if rid is None:
            continue
        copies[(rid, m.topic)].add((m.partition, m.offset))
        rec = json_record(m.value) if m.topic == "readings_json" else avro_record(m.value)
        src = recs[rid]
        reading = src.sensor_reading
        if m.topic == "readings_avro" and reading is not None and reading == reading and abs(reading) != float("inf"):
            reading = struct.unpack("<f", struct.pack("<f", reading))[0] if abs(reading) <= 3.4028234663852886e38 else reading
        ts = None if rec[3] is None else round((rec[3] - __import__("datetime").datetime(1970, 1, 1)).total_seconds() * 1000)
        ok = rec[0] == src.sensor_id and rec[1] == src.sensor_type and ts == src.event_timestamp and same(rec[2], reading)
        match[(rid, m.topic)] = match[(rid, m.topic)] and ok
    got = {(r.reading_id, r.topic): r for r in reading_jobs.publish_reconciliation(spark, folder).collect()}
    for key, n in attempts.items():
        g = got[key]
        c = len(copies.get(key, ()))
        assert (g.attempts, g.copies, g.delivered) == (n, c, c > 0), key
        assert g.content_match == (match[key] if c else None), key
    never = set(recs) - {r.reading_id for r in sent}
    assert {k[0] for k in got if k[1] is None} == never


def test_payload_field_census(spark, folder):
    import json

    from eventframes.jobs import log_jobs

    msgs = {}
    for r in tables.load(spark, folder, "topic_messages").filter("topic = 'readings_json'").collect():
        msgs[(r.partition, r.offset)] = r
    seen = defaultdict(list)
    for r in msgs.values():
        if r.value is None or len(r.value) <= 5:
            continue
        try:
            obj = json.loads(bytes(r.value[5:]).decode("utf-8", errors="replace"), object_pairs_hook=lambda p: p)
        except ValueError:
            continue
        if isinstance(obj, list) and all(isinstance(p, tuple) for p in obj):
            for name in {k for k, _ in obj}:
                seen[name].append(r.timestamp)
    declared = {"sensor_id", "sensor_type", "sensor_reading", "event_timestamp"}
    want = [(f, len(ts), len(ts) / len(msgs), f in declared, f not in declared and f.lower() in declared, min(ts), max(ts))
            for f, ts in seen.items()]
    assert_same(log_jobs.payload_field_census(spark, folder).collect(), want)


def test_topic_dump(spark, folder):
    from eventframes.jobs import log_jobs

    msgs = [r for r in tables.load(spark, folder, "topic_messages").collect() if r.topic == "readings_json"]
    got = Counter()
    for r in log_jobs.topic_dump(spark, folder).collect():
        got[(r.partition, r.offset, r.key_hex, r.value_hex, r.schema_id, r.payload_text)] += 1
    want = Counter()
    for m in msgs:
        v = None if m.value is None else bytes(m.value)
        sid = int.from_bytes(v[1:5], "big") if v is not None and len(v) >= 5 and v[0] == 0 else None
        try:
            text = None if v is None else v[5:].decode("utf-8")
        except UnicodeDecodeError:
            text = "<open>"
        key_hex = None if m.key is None else bytes(m.key).hex().upper()
        want[(m.partition, m.offset, key_hex, None if v is None else v.hex().upper(), sid, text)] += 1
    opened = Counter({k[:5]: n for k, n in want.items() if k[5] == "<open>"})
    exact = want - Counter({k: n for k, n in want.items() if k[5] == "<open>"})
    rest = got - exact
    assert sum(rest.values()) == sum(opened.values())
    assert Counter(k[:5] for k in rest.elements()) == opened
