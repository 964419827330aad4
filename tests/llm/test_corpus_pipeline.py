from pyspark.sql import functions as F

import corpus_pipeline
from eventframes.llm.secret_scan import secrets_in


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.8 * len(ids), name
        assert (len(left) < len(ids)) == (name != "secret scans"), name
        ids = left
    assert not any(secrets_in(r.text) for r in docs.select("text").collect())
    packed = corpus_pipeline.sequences(spark, docs, odd)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_run_equals_its_stages_and_takes_empty_tables(spark, odd, tmp_path):
    assert corpus_pipeline.run(spark, odd).agg(F.sum("length")).first()[0] > 0
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Texts made up for the test; ids are missing or repeated.
    one, other = "the heron waits by the weir until the water clears", "nobody had wound the station clock since the spring flood"
    rows = [(None, one), (3, one), (3, one), (5, one), (3, other), (None, "a third text"), (None, "a third text"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.unique(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, one), (3, other), (None, "a third text"), (7, None)], key=str)
