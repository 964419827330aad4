from pyspark.sql import functions as F
from eventframes.functions.time import is_finite
from eventframes.jobs import model_jobs
from eventframes.jobs.common import readings
from eventframes.operators.models import infer_sensor_types
from tests.conftest import tables_in


def test_mixture_recovers_two_populations(spark, data_root):
    rows = model_jobs.reading_mixture_fit(spark, tables_in(data_root, "sf0.01")).orderBy("component").collect()
    assert len(rows) == 2
    assert abs(rows[0].mean - 25) < 1 and abs(rows[1].mean - 100) < 2
    assert abs(sum(r.weight for r in rows) - 1) < 1e-9


def test_forecast_and_clusters_cover_sensors(spark, data_root):
    folder = tables_in(data_root, "sf0.01")
    f = model_jobs.reading_forecast(spark, folder)
    assert f.filter(F.col("forecast").isNull() | F.isnan("forecast")).count() == 0
    c = model_jobs.sensor_profile_clustering(spark, folder)
    assert c.count() == f.count()


def test_types_are_inferred_with_one_label_or_none(spark):
    # Sensors made up for the test: odd ids vibrate.
    for label in ("temperature", None):
        rows = [(i, label if i % 2 == 0 else None, 100.0 if i % 2 else 25.0) for i in range(20) for _ in range(5)]
        got = infer_sensor_types(spark.createDataFrame(rows, "sensor_id long, sensor_type string, sensor_reading double")).collect()
        assert {r.sensor_id: r.predicted for r in got} == {i: ("temperature", "vibration")[i % 2] for i in range(20)}


def test_mixture_uses_all_finite_readings(spark, data_root):
    folder = tables_in(data_root, "sf0.01")
    fit = model_jobs.reading_mixture_fit(spark, folder).first()
    assert fit.readings == readings(spark, folder).filter(is_finite("sensor_reading")).count()
