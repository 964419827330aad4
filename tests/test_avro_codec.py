import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventframes.functions import avro as avro_fn
from eventframes.model import SENSOR_READING, AvroField

# Golden records of the reading schema, bytes written by Avro's Java library.
GOLDEN = [
    (1, "temperature", 25.5, 1704067200123, "021674656D70657261747572650000CC41F6D18FA59863"),
    (8, "vibration", 100.25, 1704067200723, "1012766962726174696F6E0080C842A6DB8FA59863"),
    (64, "temperature", 25.1, 1704067201000, "80011674656D7065726174757265CDCCC841D0DF8FA59863"),
    (-1, "", 0.0, 0, "01000000000000"),
    (2147483647, "°C", -1.5, -1, "FEFFFFFF0F06C2B0430000C0BF01"),
]
SCHEMA = SENSOR_READING.avro_value_schema


def f32(x):
    return struct.unpack("<f", struct.pack("<f", x))[0]


def test_encode_matches_golden_bytes(spark):
    df = spark.createDataFrame([g[:4] for g in GOLDEN], "sensor_id bigint, sensor_type string, sensor_reading double, event_timestamp bigint")
    out = avro_fn.encode_avro(df, SCHEMA, "payload").select(F.hex("payload").alias("h")).collect()
    assert [r.h for r in out] == [g[4] for g in GOLDEN]


def test_decode_matches_golden_bytes(spark):
    df = spark.createDataFrame([(bytes.fromhex(g[4]),) for g in GOLDEN], "p binary")
    rows = avro_fn.decode_avro(df, "p", SCHEMA, "e").select("e.*").collect()
    for r, g in zip(rows, GOLDEN):
        assert (r.sensor_id, r.sensor_type, r.event_timestamp) == (g[0], g[1], g[3])
        assert r.sensor_reading == f32(g[2])


def test_decode_bad_payloads_give_nulls(spark):
    # Corrupt payloads made up for the test.
    good = GOLDEN[0][4]
    cases = [None, "", good[:-4], "FF" * 11, "0001", "00" + "01"]  # null, empty, truncated, long varint, short
    cases += [good + "FFFF"]  # trailing bytes are ignored
    df = spark.createDataFrame([(None if c is None else bytes.fromhex(c),) for c in cases], "p binary")
    rows = avro_fn.decode_avro(df, "p", SCHEMA, "e").select("e.*").collect()
    for r in rows[:-1]:
        assert all(v is None for v in r)
    assert rows[-1].sensor_id == 1


def test_negative_string_length_is_null(spark):
    # A corrupt payload made up for the test.
    # sensor_id 1, then a string length of -1 (zigzag 01)
    df = spark.createDataFrame([(bytes.fromhex("0201"),)], "p binary")
    r = avro_fn.decode_avro(df, "p", SCHEMA, "e").select("e.*").first()
    assert r.sensor_id is None and r.sensor_type is None


def test_int_out_of_range_varint_is_null(spark):
    # five-byte varint whose value exceeds 32 bits
    df = spark.createDataFrame([(bytes.fromhex("FFFFFFFF1F00"),)], "p binary")
    r = avro_fn.decode_record(df, F.col("p"), [AvroField("i", "int")], "e").select("e.*").first()
    assert r.i is None


finite_floats = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(finite_floats.filter(lambda x: abs(x) <= 3.4e38), st.sampled_from([0.0, -0.0, 1e-45, 1.4e-45, 1.17549435e-38, float("inf"), float("-inf"), float("nan")])), min_size=1, max_size=30))
def test_float_bits_match_ieee(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(F.expr(avro_fn.float_bits("x")).alias("b")).collect()
    for x, r in zip(xs, rows):
        expect = struct.unpack("<I", struct.pack("<f", x))[0]
        if math.isnan(x):
            assert r.b == 0x7FC00000
        else:
            assert r.b == expect, (x, hex(r.b), hex(expect))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), st.text(max_size=12), finite_floats.filter(lambda x: abs(x) <= 3.4e38), st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=20))
def test_round_trip(spark, recs):
    df = spark.createDataFrame(recs, "sensor_id bigint, sensor_type string, sensor_reading double, event_timestamp bigint")
    enc = avro_fn.encode_avro(df, SCHEMA, "payload")
    rows = avro_fn.decode_avro(enc, "payload", SCHEMA, "e").select("e.*").collect()
    for rec, r in zip(recs, rows):
        assert (r.sensor_id, r.sensor_type, r.event_timestamp) == (rec[0], rec[1], rec[3])
        assert r.sensor_reading == f32(rec[2])


@st.composite
def payloads(draw):
    # Payloads made up for the test: valid records, mutated and random bytes.
    kind = draw(st.sampled_from(["record", "mutated", "random", "truncated"]))
    from tests.rules import zigzag_varint

    sid = draw(st.integers(-(2**31), 2**31 - 1))
    text = draw(st.text(max_size=70)).encode("utf-8")
    reading = struct.pack("<f", draw(st.floats(width=32, allow_nan=False)))
    ts = draw(st.integers(-(2**63), 2**63 - 1))
    body = zigzag_varint(sid) + zigzag_varint(len(text)) + text + reading + zigzag_varint(ts)
    if kind == "mutated" and body:
        i = draw(st.integers(0, len(body) - 1))
        body = body[:i] + bytes([draw(st.integers(0, 255))]) + body[i + 1:]
    elif kind == "random":
        body = draw(st.binary(max_size=40))
    elif kind == "truncated":
        body = body[: draw(st.integers(0, len(body)))]
    return b"\x00\x00\x00\x00\x01" + body


@settings(max_examples=20, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=30))
def test_decode_matches_python_decoder(spark, values):
    from tests.rules import avro_record, same, to_ts

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    rows = avro_fn.decode_avro(df, F.substring("v", 6, 1 << 30), SCHEMA, "e").select("i", "e.*").collect()
    for r in rows:
        want = avro_record(values[r.i])
        got = (r.sensor_id, r.sensor_type, r.sensor_reading, to_ts(r.event_timestamp))
        assert all(same(g, w) for g, w in zip(got, want)), (values[r.i].hex(), got, want)
