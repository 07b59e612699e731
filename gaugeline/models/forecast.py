"""A day-ahead forecast of each metric's hourly level per district."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    DAY,
    HOUR,
    elapsed,
    floor_datetime,
    time_sequence,
    to_utc,
)
from gaugeline.operators.baselines import BASELINE_KEY, filter_scorable
from gaugeline.operators.reports import hour_bucket
from gaugeline.plans.materialize import materialize

_SERIES_KEY = ["district", *BASELINE_KEY]


def district_forecast(
    readings: DataFrame,
    as_of: datetime | None = None,
    min_hours: int = 48,
    half_life: timedelta = DAY,
) -> DataFrame:
    """Return today's 24 hourly ``forecast`` and ``actual`` means per district, type and metric.

    The forecast is a daily seasonal component plus a level. Seasonality is pooled across districts
    to stabilise it where there are few sensors. The level is estimated per district and
    exponentially smoothed to track weather and fleet changes. Training uses only hours before
    today, and a series needs at least ``min_hours`` of them.
    """
    today = floor_datetime(to_utc(as_of), DAY)
    hourly_means = materialize(
        filter_scorable(readings)
        .filter(
            F.col("district").isNotNull() & (F.col("event_timestamp") < today + DAY)
        )
        .groupBy(*_SERIES_KEY, hour_bucket())
        .agg(F.avg("metric_value").alias("actual"))
    )

    series_window = Window.partitionBy(*_SERIES_KEY)
    age_in_half_lives = (
        elapsed("hour_bucket", F.max("hour_bucket").over(series_window))
        / half_life.total_seconds()
    )
    training_data = (
        hourly_means.filter(F.col("hour_bucket") < today)
        .withColumns(
            {
                "hour": F.hour("hour_bucket"),
                "hours": F.count("*").over(series_window),
                "swing": F.col("actual") - F.avg("actual").over(series_window),
                "weight": F.pow(F.lit(0.5), age_in_half_lives),
            }
        )
        .filter(F.col("hours") >= min_hours)
    )
    seasonality = training_data.groupBy(*BASELINE_KEY, "hour").agg(
        F.avg("swing").alias("shape")
    )
    level = F.sum(F.col("weight") * (F.col("actual") - F.col("shape"))) / F.sum(
        "weight"
    )
    levels = (
        training_data.join(seasonality, [*BASELINE_KEY, "hour"])
        .groupBy(*_SERIES_KEY)
        .agg(level.alias("level"))
    )

    forecast = F.col("level") + F.coalesce("shape", F.lit(0.0))
    return (
        levels.withColumn(
            "hour_bucket", F.explode(time_sequence(today, today + DAY - HOUR, HOUR))
        )
        .withColumn("hour", F.hour("hour_bucket"))
        .join(seasonality, [*BASELINE_KEY, "hour"], "left")
        .join(
            hourly_means.filter(F.col("hour_bucket") >= today),
            [*_SERIES_KEY, "hour_bucket"],
            "left",
        )
        .select(
            *_SERIES_KEY,
            "hour_bucket",
            "actual",
            F.round(forecast, 6).alias("forecast")
        )
    )
