"""Streaming jobs: restarts, backfill then follow, and merged tables equal
one batch computation over all rows."""


import pytest
from pyspark.sql import functions as F

from eventframes.jobs import common
from eventframes.jobs import ingest_jobs, log_jobs
from eventframes.jobs.common import read_log
from eventframes.model import JSON_TOPIC
from eventframes.operators import readings as reading_ops
from eventframes.plans.ingest import ingest
from tests.compare import assert_same
from tests.conftest import tables_in


# Small files so that streamed jobs run over several micro-batches.
SMALL_BATCHES = {"records_per_file": 1500, "files_per_trigger": 1}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return tables_in(data_root, request.param)


def test_resume_after_stop_equals_one_run(spark, folder):
    got = ingest_jobs.ingest_resume_after_stop(spark, folder)
    want = ingest(read_log(spark, folder, JSON_TOPIC), "json", keep=("topic", "partition", "offset"))
    assert_same(got.collect(), want.select(*got.columns).collect())


def test_backfill_then_follow_writes_each_message_once(spark, folder):
    got = ingest_jobs.backfill_then_follow(spark, folder)
    want = ingest(read_log(spark, folder, JSON_TOPIC), "json")
    assert_same(got.collect(), want.select(*got.columns).collect())


def test_stream_append_sink_keeps_every_row(spark, folder):
    got = log_jobs.stream_append_sink(spark, folder)
    assert_same(got.collect(), read_log(spark, folder).collect())


def test_readings_archive_partitions_round_trip(spark, folder):
    got = ingest_jobs.readings_archive(spark, folder)
    assert got.filter(F.col("event_date") != F.to_date("event_timestamp")).count() == 0
    keep = ("topic", "partition", "offset")
    want = ingest(read_log(spark, folder, JSON_TOPIC), "json", keep=keep).unionByName(
        ingest(read_log(spark, folder, "readings_avro"), "avro", keep=keep)
    ).withColumn("event_date", F.to_date("event_timestamp"))
    assert_same(got.collect(), want.select(*got.columns).collect())


def test_ingest_plan_is_narrow(spark, folder):
    plan = ingest(read_log(spark, folder, JSON_TOPIC), "json")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_rolling_blocks_match_one_window(spark, folder):
    from pyspark.sql import Window

    r = common.readings(spark, folder)
    got = reading_ops.rolling_anomalies(r, block=64)
    x = F.col("sensor_reading")
    base = r.filter(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")) & x.isNotNull())
    w = Window.partitionBy("sensor_id").orderBy("event_timestamp", "topic", "partition", "offset").rowsBetween(-20, -1)
    s = base.select("*", F.count(x).over(w).alias("n"), F.avg(x).over(w).alias("m"), F.stddev_samp(x).over(w).alias("s"))
    want = s.filter((F.col("n") == 20) & (F.col("s") > 0) & (F.abs(x - F.col("m")) > 4 * F.col("s")))
    assert_same(got.select("topic", "partition", "offset").collect(), want.select("topic", "partition", "offset").collect())


def test_payloads_are_parsed_once(spark, folder):
    json_plan = ingest(read_log(spark, folder, JSON_TOPIC), "json")._jdf.queryExecution().executedPlan().toString()
    assert json_plan.count("from_json(") == 1
    avro_plan = ingest(read_log(spark, folder, "readings_avro"), "avro")._jdf.queryExecution().executedPlan().toString()
    # One varint match per int, long and string field of the record.
    assert avro_plan.count("regexp_extract(") == 3


@pytest.mark.parametrize("fmt", ["json", "avro"])
def test_publish_then_follow_as_a_stream(spark, folder, fmt):
    import struct

    from eventframes.plans import publish as pub
    from eventframes.session import work_dir
    from eventframes.sources import tables
    from eventframes.sources.topics import TopicSource, read_topic
    from eventframes.streaming.sinks import run_to_end, start_append
    from tests.rules import same

    run = work_dir(spark, f"t_e2e_{fmt}")
    topic = f"readings_{fmt}"
    recs = tables.load(spark, folder, "sensor_readings").select("sensor_id", "sensor_type", "sensor_reading", "event_timestamp")
    pub.publish(spark, recs, fmt, topic, f"{run}/topics", reject_folder=f"{run}/rejects")
    stream = read_topic(spark, TopicSource(path=f"{run}/topics"), topic, stream=True)
    q = start_append(ingest(stream, fmt, keep=("topic",)), f"{run}/out", f"{run}/cp")
    run_to_end(q)
    got = spark.read.parquet(f"{run}/out").collect()
    passing = [r for r in pub.label_records(recs, fmt).collect() if r.valid]
    assert len(got) == len(passing) and all(r.topic == topic for r in got)

    def f32(x):
        return struct.unpack("<f", struct.pack("<f", x))[0] if x == x and abs(x) != float("inf") else x

    def key(v):
        return tuple("nan" if isinstance(x, float) and x != x else x for x in v)

    want = sorted((key((r.sensor_id if -(2**31) <= r.sensor_id < 2**31 else None, r.sensor_type,
                        r.sensor_reading if fmt == "json" else f32(r.sensor_reading))) for r in passing), key=repr)
    have = sorted((key((r.sensor_id, r.sensor_type, r.sensor_reading)) for r in got), key=repr)
    assert have == want
    assert all(same(a, b) for a, b in zip(have, want))


def test_scans_push_filters_and_prune_columns(spark, folder):
    from eventframes.jobs import log_jobs

    plan = ingest(read_log(spark, folder, JSON_TOPIC), "json")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,readings_json)" in plan
    usage = log_jobs.schema_usage(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in usage
