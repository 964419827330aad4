from eventframes.__main__ import main
from tests.conftest import tables_in


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "usage")
    assert main(["schema_usage", tables_in(data_root, "sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
