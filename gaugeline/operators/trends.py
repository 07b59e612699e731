"""Correlation between metrics and sensor drift relative to the fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import (
    FLOAT_TOLERANCE,
    distinct_count_lower_bound,
    is_finite,
)
from gaugeline.functions.times import DAY, to_micros
from gaugeline.operators.baselines import BASELINE_KEY, SENSOR_KEY, filter_scorable
from gaugeline.operators.reports import hour_bucket
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize_with_metrics,
    materialize_lookup_with_metrics,
)


def metric_correlation(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson correlation of hourly means for each pair of metrics, per district.

    Readings are aggregated to one row per district, metric and hour before the self-join, so the
    join size depends on the number of hours and metrics rather than the number of readings.
    Metrics with fewer than ``min_hours`` hours are filtered out before the join.
    """
    hourly_means = (
        readings.filter(F.col("district").isNotNull() & is_finite("metric_value"))
        .groupBy("district", "metric_name", hour_bucket())
        .agg(F.avg("metric_value").alias("mean"))
        .withColumn(
            "hours", F.count("*").over(Window.partitionBy("district", "metric_name"))
        )
        .filter(F.col("hours") >= min_hours)
        .drop("hours")
    )
    left, right = (
        hourly_means.withColumnsRenamed({"metric_name": f"metric_{side}", "mean": side})
        for side in "ab"
    )
    stddev_a = F.stddev_samp("a")
    stddev_b = F.stddev_samp("b")
    correlation = F.when(
        F.least(stddev_a, stddev_b) >= FLOAT_TOLERANCE,
        F.covar_samp("a", "b") / (stddev_a * stddev_b),
    )
    return (
        left.join(right, ["district", "hour_bucket"])
        .filter(F.col("metric_a") < F.col("metric_b"))
        .groupBy("district", "metric_a", "metric_b")
        .agg(F.count("*").alias("shared_hours"), correlation.alias("correlation"))
        .filter(F.col("shared_hours") >= min_hours)
    )


def sensor_drift(readings: DataFrame, min_times: int = 10) -> DataFrame:
    """Estimate each sensor's offset and drift rate relative to its fleet, to plan calibration.

    The fleet baseline is the hourly mean of same-type sensors, which controls for weather and time
    of day. Sensors with fewer than ``min_times`` distinct timestamps are excluded.
    """
    scorable = filter_scorable(readings).select("*", hour_bucket())
    fleet_means = scorable.groupBy(*BASELINE_KEY, "hour_bucket").agg(
        F.avg("metric_value").alias("fleet_mean")
    )
    # Centre the time axis on the data to preserve floating-point precision.
    fleet_means, observed = materialize_lookup_with_metrics(
        fleet_means, middle=F.avg(F.unix_micros("hour_bucket"))
    )
    residual = F.col("metric_value") - F.col("fleet_mean")
    centred_days = (
        F.unix_micros("event_timestamp") - int(observed["middle"] or 0)
    ) / to_micros(DAY)
    fits = (
        scorable.join(fleet_means, [*BASELINE_KEY, "hour_bucket"])
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.avg(residual).alias("mean_offset"),
            F.regr_slope(residual, centred_days).alias("drift_per_day"),
            distinct_count_lower_bound("event_timestamp").alias("times"),
        )
        .filter(F.col("sample_count") >= min_times)
    )

    # An exact distinct count shuffles every reading, so run it only if the lower bound is too low.
    needs_exact_count = F.col("times") < min_times
    fits, observed = materialize_with_metrics(
        fits, doubtful=F.count_if(needs_exact_count)
    )
    if observed["doubtful"]:
        sparse_sensors = (
            scorable.join(
                materialize_lookup(fits.filter(needs_exact_count).select(*SENSOR_KEY)),
                SENSOR_KEY,
            )
            .groupBy(*SENSOR_KEY)
            .agg(F.count_distinct("event_timestamp").alias("exact_times"))
            .filter(F.col("exact_times") < min_times)
        )
        fits = fits.join(sparse_sensors, SENSOR_KEY, "left_anti")
    return fits.drop("times")
