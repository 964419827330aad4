"""Every job runs on tables with no rows and returns an empty or summary
result instead of failing."""

import tempfile

import pytest

from eventframes.__main__ import jobs
from eventframes.sources import tables
from tests.conftest import tables_in

TABLES = ["sensor_readings", "send_log", "topic_messages", "raw_payloads", "registry_schemas"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for t in TABLES:
        tables.load(spark, tables_in(data_root, "sf0.01"), t).limit(0).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    out = jobs()[name](spark, empty_dir)
    assert out.count() <= 2, name
