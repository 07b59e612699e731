"""Baseline statistics per device type and metric.

The baseline key has low cardinality and each group holds a large share of the table, so baselines
are always aggregated and joined back, never computed in a window partitioned by that key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_finite
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize,
    materialize_lookup_with_metrics,
)
from gaugeline.plans.quantiles import exact_quantile

BASELINE_KEY = ["device_type", "metric_name"]
SENSOR_KEY = ["device_id", *BASELINE_KEY]


def filter_scorable(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null device type and a finite value."""
    return readings.filter(F.col("device_type").isNotNull() & is_finite("metric_value"))


def zscore_baselines(readings: DataFrame) -> DataFrame:
    """Build a lookup table of ``mean_val`` and sample ``stddev_val`` per device type and metric.

    Groups with a null device type, zero variance or any non-finite value have no baseline.
    """
    # Comparing min and max is exact, whereas rounding can give constant values a non-zero stddev.
    has_variance = F.min("metric_value") < F.max("metric_value")
    baselines = (
        readings.filter(F.col("device_type").isNotNull())
        .groupBy(*BASELINE_KEY)
        .agg(
            F.avg("metric_value").alias("mean_val"),
            F.when(has_variance, F.stddev_samp("metric_value")).alias("stddev_val"),
        )
    )
    return materialize_lookup(
        baselines.filter(is_finite("stddev_val") & (F.col("stddev_val") > 0))
    )


def z_score() -> Column:
    """Return the absolute z-score of a reading that has been joined to its baseline."""
    return F.abs(F.col("metric_value") - F.col("mean_val")) / F.col("stddev_val")


def compute_hourly_robust_baselines(readings: DataFrame) -> DataFrame:
    """Compute exact ``median_val`` and ``mad`` (median absolute deviation) per baseline key and ``hour``."""
    keys = ["hour", *BASELINE_KEY]
    with_hour = filter_scorable(readings).withColumn("hour", F.hour("event_timestamp"))
    abs_deviation = F.abs(F.col("metric_value") - F.col("median_val"))
    median_deviations = exact_quantile(
        _build_histogram_with_median(with_hour, keys),
        ["median_val", *keys],
        abs_deviation,
        F.col("count"),
        0.5,
    )
    return median_deviations.select(*keys, "median_val", F.col("quantile").alias("mad"))


def clipped_baselines(
    readings: DataFrame, sigmas: float = 3.0, max_rounds: int = 10
) -> DataFrame:
    """Compute robust baselines by sigma clipping: repeatedly drop values beyond ``sigmas``.

    The retained values always form an interval, so each iteration only narrows two bounds per group.
    Readings are scanned once; iterations run over their histogram, and only for unconverged groups.
    """
    histogram = _build_histogram_with_median(filter_scorable(readings), BASELINE_KEY)
    clip_limit = sigmas * F.col("stddev_val")
    max_deviation = F.greatest(
        F.col("high") - F.col("mean_val"), F.col("mean_val") - F.col("low")
    )
    has_outliers = ((clip_limit > 0) & (max_deviation > clip_limit)).eqNullSafe(True)
    in_previous_bounds = F.col("metric_value").between(F.col("low"), F.col("high"))
    is_inlier = in_previous_bounds & (
        F.abs(F.col("metric_value") - F.col("mean_val")) <= clip_limit
    )

    results = []
    inliers = histogram
    original_count = F.sum("count")
    for iteration in range(max_rounds + 1):
        summary = inliers.groupBy(*BASELINE_KEY).agg(
            original_count.alias("sample_count"), *_moment_aggregates()
        )
        summary, metrics = materialize_lookup_with_metrics(
            summary, unsettled=F.count_if(has_outliers)
        )
        is_last = iteration == max_rounds or not metrics["unsettled"]
        finished = summary if is_last else summary.filter(~has_outliers)
        results.append(
            finished.drop("low", "high").withColumn("rounds", F.lit(iteration))
        )
        if is_last:
            break
        inliers = histogram.join(summary.filter(has_outliers), BASELINE_KEY).filter(
            is_inlier
        )
        original_count = F.max("sample_count")
    return reduce(DataFrame.unionByName, results)


def _build_histogram_with_median(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's distinct values with their ``count`` and the group's ``median_val``."""
    histogram = materialize(readings.groupBy(*keys, "metric_value").count())
    medians = exact_quantile(
        histogram, keys, F.col("metric_value"), F.col("count"), 0.5
    )
    medians = materialize_lookup(
        medians.select(*keys, F.col("quantile").alias("median_val"))
    )
    return histogram.join(medians, keys)


def _moment_aggregates() -> list[Column]:
    """Return summary aggregates for a histogram, centring on the median for numerical stability."""
    offset = F.col("metric_value") - F.col("median_val")
    total_count = F.sum("count")
    sum_offsets = F.sum(F.col("count") * offset)
    sum_squares = F.sum(F.col("count") * offset * offset)
    centred_sum_squares = F.greatest(
        sum_squares - sum_offsets * sum_offsets / total_count, F.lit(0.0)
    )
    return [
        total_count.alias("kept_count"),
        (F.max("median_val") + sum_offsets / total_count).alias("mean_val"),
        F.sqrt(F.try_divide(centred_sum_squares, total_count - 1)).alias("stddev_val"),
        F.min("metric_value").alias("low"),
        F.max("metric_value").alias("high"),
    ]
