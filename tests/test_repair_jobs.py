"""Live publishing, replay of dead letters and routing by schema, against
plain-Python versions of their rules."""

import json
import math

import pytest
from pyspark.sql import functions as F

from eventframes.functions.json import same_case_names
from tests.conftest import tables_in
from tests.rules import avro_record, json_record, same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return tables_in(data_root, request.param)


def equal(got, want, value):
    """Whether two readings agree; text that is no UTF-8 may be worded freely."""
    try:
        bytes(value or b"").decode()
    except UnicodeDecodeError:
        got, want = (r[:1] + (r[1] is None,) + r[2:] for r in (got, want))
    return all(same(a, b) for a, b in zip(got, want))


def lower(text):
    """JSON text with all names in lower case, the last of equal ones kept."""
    return json.dumps(json.loads(text, object_pairs_hook=lambda pairs: {k.lower(): v for k, v in pairs}))


def mended(value):
    ways = [b"_____" + value, value]
    for way in ways:
        try:
            found = json_record(b"_____" + lower(way[5:].decode("utf-8", "replace")).encode())
        except ValueError:
            continue
        if None not in found[:3]:
            return found
    found = avro_record(value) if value[:5] == b"\0\0\0\0\1" else (None,) * 4
    return None if None in found[:3] else found


# Letters made up for the test: upper-case names, no header, and one beyond repair.
LETTERS = [
    (None, b'\0\0\0\0\3{"SENSOR_ID":1,"Sensor_Type":"vibration","sensor_reading":2.5}', "t", 0, 1, None, 0, "incomplete"),
    (None, b'{"sensor_id":2,"sensor_type":"a","sensor_reading":1,"event_timestamp":5}', "t", 0, 2, None, 0, "bad_frame"),
    (None, b"\0\0\0\0\3[]", "t", 0, 3, None, 0, "undecodable"),
    (None, None, "t", 1, 3, None, 0, "tombstone"),
]
LETTER = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, reason string"


RECORD = "reading_id bigint, sensor_id bigint, sensor_type string, sensor_reading double, event_timestamp bigint"


def test_only_names_change_their_case(spark):
    text = '{"SENSOR_ID" : 1, "x": "SENSOR_ID", "y": "\\"SENSOR_ID\\": 2"}'
    got = spark.range(1).select(same_case_names(F.lit(text), ["sensor_id"])).first()[0]
    assert json.loads(got) == {"sensor_id": 1, "x": "SENSOR_ID", "y": '"SENSOR_ID": 2'}
