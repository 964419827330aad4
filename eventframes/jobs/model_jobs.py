"""Model jobs: type inference, mixture fit, clustering and forecasting.

Fits that pass over the readings several times start from readings
checkpointed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventframes.jobs.common import checkpointed_readings, readings, table
from eventframes.operators import models


def sensor_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sensor's type from its readings, to catch mislabels."""
    return models.infer_sensor_types(table(spark, data_dir, "sensor_readings"))


def reading_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component Gaussian mixture over all delivered finite readings."""
    return models.mixture_fit(spark, checkpointed_readings(spark, data_dir))


def sensor_profile_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors clustered by level, spread and rate."""
    return models.profile_clusters(checkpointed_readings(spark, data_dir))


def reading_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's next-hour mean reading from its recent hourly means."""
    return models.hourly_forecast(readings(spark, data_dir))
