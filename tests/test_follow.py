from eventframes.__main__ import main, topic_source
from eventframes.jobs import ingest_jobs
from eventframes.model import AVRO_TOPIC, JSON_TOPIC
from eventframes.sources import tables


def rows(df):
    return sorted(map(str, df.select("partition", "offset", "sensor_id", "sensor_reading", "event_timestamp").collect()))


def test_live_ingest_equals_the_single_topic_ingests(spark, odd):
    live = ingest_jobs.live_topic_ingest(spark, odd)
    assert rows(live.filter(live.topic == JSON_TOPIC)) == rows(ingest_jobs.json_ingest_stream(spark, odd))
    assert rows(live.filter(live.topic == AVRO_TOPIC)) == rows(ingest_jobs.avro_ingest_stream(spark, odd))


def test_following_resumes_after_a_stop(spark, odd, tmp_path):
    log = tables.load(spark, odd, "topic_messages")
    for part in (log.filter("offset < 100"), log.filter("offset >= 100")):
        part.write.mode("append").parquet(f"{tmp_path}/log")
        args = ["follow", f"{tmp_path}/log", "--output", f"{tmp_path}/out", "--checkpoint", f"{tmp_path}/checkpoint", "--trigger", "availableNow"]
        assert main(args) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(ingest_jobs.live_topic_ingest(spark, odd))


def test_kafka_options_reach_the_source(spark):
    source = topic_source(spark, "kafka", ["kafka.bootstrap.servers=host:9092", "minPartitions=64"])
    assert source.kafka == {"kafka.bootstrap.servers": "host:9092", "minPartitions": "64"}
