"""Numbers in text fields come back as they were written."""

import pytest
from pyspark.sql import functions as F

from eventframes.model import SENSOR_READING
from eventframes.operators.codecs import json_typed


@pytest.mark.parametrize("written, text", [
    ("1e2", "1e2"), ("1.50", "1.50"), ("-0.0", "-0.0"), ("12345678901234567890.123456789", "12345678901234567890.123456789"),
    ("NaN", "NaN"), ("-Infinity", "-Infinity"), (r'"\"NaN\""', '"NaN"'), ('"1.0"', "1.0"), ("true", "true"), ("null", None),
    ("01", "unreadable"), ("1.", "unreadable"), ("+1", "unreadable"),
])
def test_number_in_a_text_field(spark, written, text):
    body = f'{{"sensor_id": 3, "sensor_type" :{written} , "sensor_reading":1e2}}'
    found = json_typed(spark.range(1).select(F.lit(body).alias("body")), "body", SENSOR_READING, "event").first().event
    want = (None, None, None) if text == "unreadable" else (3, text, 100.0)
    assert found[:3] == want
