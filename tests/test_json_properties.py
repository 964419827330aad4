"""Generated JSON bodies: the contract check and the text decoder agree with
plain-Python statements of their rules.  All bodies are made up for the
test, including deliberately broken ones."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from eventframes.model import SENSOR_READING
from eventframes.operators.contracts import check_json
from tests.rules import contract_labels

NAMES = ["sensor_id", "sensor_type", "sensor_reading", "event_timestamp", "Sensor_ID", "site"]
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(10**20), 10**20),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=6),
)
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                      st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=6)


@st.composite
def bodies(draw):
    pairs = draw(st.lists(st.tuples(st.sampled_from(NAMES), values), max_size=5))
    text = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"
    damage = draw(st.sampled_from(["none", "none", "none", "space", "trailing", "bom", "nan", "array", "truncate", "scalar"]))
    if damage == "space":
        text = " \n" + text + "\t "
    elif damage == "trailing":
        text = text + " x"
    elif damage == "bom":
        text = "﻿" + text
    elif damage == "nan" and pairs:
        text = text.replace(json.dumps(pairs[0][1]), "NaN", 1) if json.dumps(pairs[0][1]) in text else text
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "truncate":
        text = text[: max(0, len(text) - 2)]
    elif damage == "scalar":
        text = json.dumps(draw(scalars))
    return text


@settings(max_examples=15, deadline=None)
@given(st.lists(bodies(), min_size=1, max_size=25))
def test_contract_labels_match_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "payload_id bigint, body string")
    got = {r.payload_id: list(r.violations) for r in check_json(df, "body", SENSOR_READING.contract()).collect()}
    for i, t in enumerate(texts):
        assert got[i] == contract_labels(t), (t, got[i])


@settings(max_examples=15, deadline=None)
@given(st.lists(bodies(), min_size=1, max_size=25))
def test_typed_ingest_matches_rules(spark, texts):
    from pyspark.sql import functions as F

    from eventframes.plans.ingest import ingest
    from tests.rules import json_record, same

    values = [b"\x00\x00\x00\x00\x03" + t.encode("utf-8") for t in texts]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, value binary").withColumn("partition", F.lit(0))
    got = {r.offset: r for r in ingest(df, "json").collect()}
    for i, v in enumerate(values):
        want = json_record(v)
        r = got[i]
        row = (r.sensor_id, r.sensor_type, r.sensor_reading, r.event_timestamp)
        for j, (g, w) in enumerate(zip(row, want)):
            if j == 1 and isinstance(w, str) and w == "<nested>":
                continue
            if j == 1 and w is not None and not isinstance(w, str):
                continue
            assert same(g, w) or (j == 1 and _same_number_text(g, w)), (texts[i], j, g, w)


def _same_number_text(got, want):
    try:
        return float(got) == float(want)
    except (TypeError, ValueError):
        return False
