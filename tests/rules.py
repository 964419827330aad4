"""Plain-Python statements of the decoding rules, used as brute-force
checks of the Spark jobs on small tables."""

import json
import math
import re
import struct
from datetime import datetime, timedelta, timezone

INT_RE = re.compile(r"^-?[0-9]+$")
NUM_RE = re.compile(r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$|^(?:NaN|-?Infinity)$")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MIN_MS, MAX_MS = -62135596800000, 253402300799999


def to_ts(ms):
    if ms is None or not (MIN_MS <= ms <= MAX_MS):
        return None
    return (EPOCH + timedelta(milliseconds=ms)).replace(tzinfo=None)


def _num_text(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
    return v


def json_record(value):
    """(sensor_id, sensor_type, sensor_reading, event_timestamp) of a framed
    JSON message value; all None when it cannot be read."""
    none = (None, None, None, None)
    if value is None or len(value) <= 5:
        return none
    text = bytes(value[5:]).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return none
    if not isinstance(obj, dict):
        return none
    sid = obj.get("sensor_id")
    if isinstance(sid, bool):
        sid = None
    elif isinstance(sid, int) or (isinstance(sid, str) and INT_RE.match(sid)):
        sid = int(sid)
        sid = sid if -(2**31) <= sid <= 2**31 - 1 else None
    else:
        sid = None
    st = obj.get("sensor_type")
    if isinstance(st, bool):
        st = "true" if st else "false"
    elif isinstance(st, (int, float)):
        st = str(_num_text(st))
    elif isinstance(st, (dict, list)):
        st = "<nested>"
    rd = obj.get("sensor_reading")
    if isinstance(rd, bool):
        rd = None
    elif isinstance(rd, (int, float)):
        rd = float(rd)
    elif isinstance(rd, str) and NUM_RE.match(rd):
        rd = float(rd)
    else:
        rd = None
    ts = obj.get("event_timestamp")
    ts = to_ts(ts) if isinstance(ts, int) and not isinstance(ts, bool) and -(2**63) <= ts < 2**63 else None
    return (sid, st, rd, ts)


def _varint(b, pos, max_bytes):
    raw = 0
    for i in range(max_bytes):
        if pos + i >= len(b):
            return None, None
        byte = b[pos + i]
        raw |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return raw, pos + i + 1
    return None, None


def _zz(raw):
    return (raw >> 1) ^ -(raw & 1)


def avro_record(value):
    none = (None, None, None, None)
    if value is None or len(value) <= 5:
        return none
    b = bytes(value[5:])
    raw, pos = _varint(b, 0, 5)
    if raw is None or raw > 0xFFFFFFFF:
        return none
    sid = _zz(raw)
    raw, pos = _varint(b, pos, 10)
    if raw is None or raw >= 2**64:
        return none
    n = _zz(raw)
    if n < 0 or pos + n > len(b):
        return none
    st = b[pos:pos + n].decode("utf-8", errors="replace")
    pos += n
    if pos + 4 > len(b):
        return none
    rd = struct.unpack("<f", b[pos:pos + 4])[0]
    pos += 4
    raw, pos = _varint(b, pos, 10)
    if raw is None or raw >= 2**64:
        return none
    ts = _zz(raw)
    return (sid, st, rd, to_ts(ts))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated name")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"non-standard token {name}")


def contract_labels(body):
    """Sorted violation labels of a device body under the reading contract."""
    if body is None:
        return ["$:malformed"]
    try:
        doc = json.loads(body, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except ValueError:
        return ["$:malformed"]
    if not isinstance(doc, dict):
        return ["$:type"]
    labels = []

    def is_num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    for name, kind, required in (("sensor_id", "number", True), ("sensor_type", "string", True),
                                 ("sensor_reading", "number", True), ("event_timestamp", "number", False)):
        if name not in doc:
            if required:
                labels.append(f"{name}:required")
            continue
        v = doc[name]
        ok = is_num(v) if kind == "number" else isinstance(v, str)
        if not ok:
            labels.append(f"{name}:type")
        elif name == "sensor_id" and v <= 0:
            labels.append("sensor_id:exclusiveMinimum")
    return sorted(labels)


def json_text_fields(value):
    """(sensor_id, sensor_type, sensor_reading) as the text reader sees them:
    None for unreadable payloads, else the Python value of each field."""
    if value is None or len(value) <= 5:
        return None
    text = bytes(value[5:]).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return tuple(obj.get(k) for k in ("sensor_id", "sensor_type", "sensor_reading"))


def quarantine_reason(topic, value):
    if value is None:
        return "tombstone"
    if len(value) < 5 or value[0] != 0:
        return "bad_frame"
    sid = int.from_bytes(bytes(value[1:5]), "big")
    if sid != {"readings_json": 3, "readings_avro": 1}.get(topic):
        return "wrong_schema"
    rec = json_record(value) if topic == "readings_json" else avro_record(value)
    if all(v is None for v in rec):
        return "undecodable"
    if any(v is None for v in rec[:3]):
        return "incomplete"
    return None


def zigzag_varint(n):
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_value(sid, stype, reading, ts, schema_id=1):
    """Framed Avro value of a record, None when Avro cannot hold it."""
    if None in (sid, stype, reading, ts) or not (-(2**31) <= sid <= 2**31 - 1):
        return None
    if not math.isnan(reading) and not math.isinf(reading) and abs(reading) > 3.4028234663852886e38:
        return None
    text = stype.encode("utf-8")
    body = zigzag_varint(sid) + zigzag_varint(len(text)) + text + struct.pack("<f", reading) + zigzag_varint(ts)
    return b"\x00" + schema_id.to_bytes(4, "big") + body
