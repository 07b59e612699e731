"""Forecasting, clustering and anomaly detection models fitted to the snapshot's readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.partitions import between_days
from gaugeline.models import forecast, level_shifts, multivariate, profiles
from gaugeline.models.degradation import DegradationModel
from gaugeline.queries.settings import AS_OF
from gaugeline.sources.snapshot import load
from gaugeline.sources.storage import create_unique_dir


def district_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's hourly forecast and actual values per district and metric."""
    return forecast.district_forecast(load(spark, data_dir, "readings"), AS_OF)


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by their daily profile."""
    return profiles.profile_clusters(load(spark, data_dir, "readings"))


def degraded_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a degradation classifier on earlier days, save it, and score today's readings."""
    readings = load(spark, data_dir, "readings")
    from_today = between_days(AS_OF.date())
    model = DegradationModel.fit(readings.filter(~from_today))
    model.save(create_unique_dir(spark, "degradation-model"))
    return model.score(readings.filter(from_today))


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that are multivariate outliers for their device type."""
    return multivariate.multivariate_anomalies(load(spark, data_dir, "readings"))


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points that mark a sustained shift in a sensor's level."""
    return level_shifts.level_shifts(load(spark, data_dir, "readings"))
