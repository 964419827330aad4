
import pytest

from eventframes.jobs import ingest_jobs
from eventframes.sources import tables
from tests.rules import avro_record, json_record, same
from tests.conftest import tables_in


def _messages(spark, folder, topic):
    rows = tables.load(spark, folder, "topic_messages").filter(f"topic = '{topic}'").collect()
    return {(r.partition, r.offset): r for r in rows}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("topic,job,rule", [
    ("readings_json", ingest_jobs.json_ingest_stream, json_record),
    ("readings_avro", ingest_jobs.avro_ingest_stream, avro_record),
])
def test_ingest_matches_rules(spark, data_root, folder_name, topic, job, rule):
    folder = tables_in(data_root, folder_name)
    msgs = _messages(spark, folder, topic)
    out = job(spark, folder).collect()
    total = tables.load(spark, folder, "topic_messages").filter(f"topic = '{topic}'").count()
    assert len(out) == total
    bad = []
    for r in out:
        expect = rule(msgs[(r.partition, r.offset)].value)
        got = (r.sensor_id, r.sensor_type, r.sensor_reading, r.event_timestamp)
        for i, (g, e) in enumerate(zip(got, expect)):
            if i == 1 and e == "<nested>":
                continue
            if not same(g, e):
                bad.append((r.partition, r.offset, got, expect))
                break
    assert not bad, bad[:5]
