
import pytest

from eventframes.jobs import codec_jobs, log_jobs, reading_jobs
from tests.compare import assert_same, duck
from tests.conftest import tables_in

CASES = [
    (log_jobs.frame_header_parse, log_jobs.FRAME_HEADER_SQL),
    (log_jobs.schema_usage, log_jobs.SCHEMA_USAGE_SQL),
    (log_jobs.registry_subjects, log_jobs.REGISTRY_SUBJECTS_SQL),
    (log_jobs.partition_load_report, log_jobs.PARTITION_LOAD_SQL),
    (log_jobs.offset_gap_report, log_jobs.OFFSET_GAP_SQL),
    (log_jobs.redelivery_report, log_jobs.REDELIVERY_SQL),
    (log_jobs.compacted_topic_snapshot, log_jobs.COMPACTED_SQL),
    (log_jobs.message_dedup, log_jobs.MESSAGE_DEDUP_SQL),
    (log_jobs.topic_offset_range_read, log_jobs.OFFSET_RANGE_SQL),
    (log_jobs.topic_time_range_read, log_jobs.TIME_RANGE_SQL),
    (log_jobs.topic_stream_scan, log_jobs.TOPIC_SCAN_SQL),
    (log_jobs.stream_append_sink, log_jobs.APPEND_SINK_SQL),
    (log_jobs.topic_publish, log_jobs.TOPIC_PUBLISH_SQL),
    (log_jobs.message_schema_lookup, log_jobs.SCHEMA_LOOKUP_SQL),
    (reading_jobs.sensor_type_vocabulary, reading_jobs.VOCABULARY_SQL),
    (reading_jobs.type_conflict_report, reading_jobs.TYPE_CONFLICT_SQL),
    (reading_jobs.event_time_collisions, reading_jobs.TIME_COLLISIONS_SQL),
    (reading_jobs.raw_payload_dedup, reading_jobs.PAYLOAD_DEDUP_SQL),
    (reading_jobs.delivery_report, reading_jobs.DELIVERY_REPORT_SQL),
    (codec_jobs.avro_contract_check, codec_jobs.AVRO_CONTRACT_SQL),
    (codec_jobs.stable_message_key, codec_jobs.STABLE_KEY_SQL),
    (codec_jobs.avro_key_encode, codec_jobs.AVRO_KEY_SQL),
    (codec_jobs.avro_narrowing_report, codec_jobs.NARROWING_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = tables_in(data_root, folder_name)
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same(got, want)
