"""Publishing: contracts, reject sinks, and values that decode back to the
records that passed."""

import struct

import pytest
from pyspark.sql import functions as F

from eventframes.functions.frames import strip_frame
from eventframes.model import SENSOR_READING
from eventframes.operators.codecs import avro_typed, check_format
from eventframes.plans import publish as pub
from eventframes.plans.ingest import ingest
from eventframes.session import work_dir
from eventframes.sources import tables
from tests.conftest import tables_in

FIELDS = ["sensor_id", "sensor_type", "sensor_reading", "event_timestamp"]


def f32(x):
    return struct.unpack("<f", struct.pack("<f", x))[0] if x == x and abs(x) != float("inf") else x


def key(v):
    return tuple("nan" if isinstance(x, float) and x != x else x for x in v)


def test_unknown_format_is_refused_before_work():
    with pytest.raises(ValueError):
        check_format("xml")


def test_violations_without_reject_sink_fail(spark):
    # A record made up for the test; its id breaks the JSON contract.
    recs = spark.createDataFrame([(0, "vibration", 1.0, 5)], "sensor_id bigint, sensor_type string, sensor_reading double, event_timestamp bigint")
    with pytest.raises(pub.ContractViolation):
        pub.publish(spark, recs, "json", "readings_json", work_dir(spark, "t_pub"))


@pytest.mark.parametrize("fmt", ["json", "avro"])
def test_publish_round_trip(spark, data_root, fmt):
    folder = tables_in(data_root, "odd")
    recs = tables.load(spark, folder, "sensor_readings").select(*FIELDS)
    run = work_dir(spark, f"t_pub_{fmt}")
    topic = f"readings_{fmt}"
    out = pub.publish(spark, recs, fmt, topic, f"{run}/topics", reject_folder=f"{run}/rejects")
    labelled = pub.label_records(recs, fmt).collect()
    passing = [r for r in labelled if r.valid]
    assert out.count() == len(passing)
    assert out.select("key").distinct().count() == len(passing)
    assert spark.read.parquet(f"{run}/rejects").count() == len(labelled) - len(passing)
    if fmt == "json":
        back = ingest(out.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), "json")
        got = [(r.sensor_id, r.sensor_type, r.sensor_reading) for r in back.collect()]
        want = [(r.sensor_id if -(2**31) <= r.sensor_id < 2**31 else None, r.sensor_type, r.sensor_reading) for r in passing]
    else:
        back = avro_typed(out, strip_frame("value"), SENSOR_READING, "e").select("e.*")
        got = [(r.sensor_id, r.sensor_type, r.sensor_reading) for r in back.collect()]
        want = [(r.sensor_id, r.sensor_type, f32(r.sensor_reading)) for r in passing]
    assert sorted(map(key, got), key=repr) == sorted(map(key, want), key=repr)


def test_starting_offsets_resume_after_recorded_ends(spark):
    import json

    from eventframes.sources.topics import starting_offsets

    ends = spark.createDataFrame([("t", 0, 41), ("t", 3, 7), ("u", 1, 0)], "topic string, partition int, end_offset bigint")
    assert json.loads(starting_offsets(ends)) == {"t": {"0": 42, "3": 8}, "u": {"1": 1}}


def test_record_helpers(spark):
    from eventframes.operators.codecs import native_avro_available, pack_record, with_key, with_stamp

    df = spark.createDataFrame([(1, "vibration", 2.0, 5, 10)], "sensor_id int, sensor_type string, sensor_reading double, event_timestamp bigint, reading_id bigint")
    packed = pack_record(df, SENSOR_READING)
    assert packed.select("record.*").columns == SENSOR_READING.field_names
    k1 = with_key(df, ["reading_id"]).first().key_text
    k2 = with_key(df, ["reading_id"]).first().key_text
    assert k1 == k2 and len(k1) == 36
    stamped = with_stamp(df.drop("event_timestamp")).first().event_timestamp
    assert stamped > 1_700_000_000_000
    assert native_avro_available(spark) in (True, False)


def test_publish_returns_only_what_it_added(spark):
    # Records made up for the test.
    recs = spark.createDataFrame([(1, "vibration", 2.0, 5), (2, "temperature", 3.0, None)],
                                 "sensor_id bigint, sensor_type string, sensor_reading double, event_timestamp bigint")
    run = work_dir(spark, "t_pub_twice")
    first = pub.publish(spark, recs, "json", "readings_json", f"{run}/topics")
    second = pub.publish(spark, recs, "json", "readings_json", f"{run}/topics")
    assert first.count() == 2 and second.count() == 2
    assert spark.read.parquet(f"{run}/topics").count() == 4
