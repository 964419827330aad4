import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


# Spark hands timestamps to Python in the process's local time; the tests
# state expected times in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventframes-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("eventframes-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_in(data_root: str, name: str) -> str:
    """The table folder ``name`` under the test data root; the test is
    skipped when that folder is not there."""
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return folder


@pytest.fixture(scope="session")
def sf001(data_root):
    return tables_in(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return tables_in(data_root, "odd")
