"""Aggregate operational metrics per epoch-aligned period.

A series is identified by a namespace, a metric name and a set of dimension pairs. Samples are
bucketed by event time, even if they arrive late. Null and non-finite values are ignored.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.dimensions import dimension_label, dimension_pairs
from gaugeline.functions.numbers import SKETCH_ACCURACY, is_finite
from gaugeline.functions.times import HOUR, MINUTE, floor_time
from gaugeline.plans.materialize import materialize_lookup, materialize
from gaugeline.plans.quantiles import exact_quantile

# Statistics supported by charts and alarm rules.
SUM, P99 = "Sum", "p99"
SERIES_PERIOD_KEY = ["namespace", "metric_name", "dims", "period_start"]


def bucket_by_period(samples: DataFrame, period: timedelta) -> DataFrame:
    """Return each finite ``value`` with its series and period. ``dims`` is the dimension label."""
    return (
        samples.filter(is_finite("value"))
        .withColumns(
            {"dims": dimension_label(), "period_start": floor_time("ts", period)}
        )
        .select(*SERIES_PERIOD_KEY, "value")
    )


def period_sum(samples: DataFrame, period: timedelta = 5 * MINUTE) -> DataFrame:
    """Sum values per series and period, omitting periods without samples."""
    return (
        bucket_by_period(samples, period)
        .groupBy(*SERIES_PERIOD_KEY)
        .agg(F.count("*").alias("sample_count"), F.sum("value").alias("value"))
    )


def period_percentile(
    samples: DataFrame, period: timedelta = 5 * MINUTE, fraction: float = 0.99
) -> DataFrame:
    """Compute an exact, linearly interpolated percentile per series and period."""
    statistics = compute_period_statistics(
        materialize(value_counts(samples, period)), fraction
    )
    return statistics.select(
        *SERIES_PERIOD_KEY, "sample_count", F.col("quantile").alias("value")
    )


def value_counts(samples: DataFrame, period: timedelta) -> DataFrame:
    """Count occurrences of each distinct ``value`` per series and period."""
    return (
        bucket_by_period(samples, period).groupBy(*SERIES_PERIOD_KEY, "value").count()
    )


def compute_period_statistics(counts: DataFrame, fraction: float) -> DataFrame:
    """Compute ``sample_count``, ``total`` and an exact ``quantile`` per series and period.

    ``counts`` is a ``value_counts`` result, or a union of several.
    """
    # Sorting is fastest with a numeric leading key, so put the period first.
    return exact_quantile(
        counts, SERIES_PERIOD_KEY[::-1], F.col("value"), F.col("count"), fraction
    )


def approx_period_percentiles(
    samples: DataFrame, period: timedelta = HOUR
) -> DataFrame:
    """Compute the approximate median and p99 per series and period in a single pass."""
    estimates = F.approx_percentile("value", [0.5, 0.99], SKETCH_ACCURACY)
    return (
        bucket_by_period(samples, period)
        .groupBy(*SERIES_PERIOD_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            estimates[0].alias("p50_value"),
            estimates[1].alias("p99_value"),
        )
    )


def match_samples_to_monitors(
    samples: DataFrame, monitors: DataFrame, key: str
) -> DataFrame:
    """Join finite samples to their monitors, adding ``period_start`` and a ``weight`` of 1.

    A monitor is a chart line or an alarm rule, defined by a ``key``, a series, a ``statistic``
    and ``period_seconds``.
    """
    join_keys = ["namespace", "metric_name", "pairs"]
    lookup = monitors.withColumn("pairs", dimension_pairs())
    # Samples are heavily skewed toward a few series, so avoid shuffling them by series.
    lookup = materialize_lookup(
        lookup.select(key, *join_keys, "statistic", "period_seconds")
    )
    return (
        samples.filter(is_finite("value"))
        .withColumn("pairs", dimension_pairs())
        .join(lookup, join_keys)
        .withColumn("period_start", floor_time("ts", F.col("period_seconds")))
        .select(key, "statistic", "period_start", "value", F.lit(1).alias("weight"))
    )


def preaggregate_samples(weighted_samples: DataFrame, key: str) -> DataFrame:
    """Materialize mergeable partial aggregates of ``match_samples_to_monitors`` output.

    Per period, a p99 keeps its distinct values with their ``weight``, and a sum only the total.
    """
    is_sum = F.col("statistic") == SUM
    unknown_statistic_error = F.raise_error(
        F.concat(F.lit("unknown statistic: "), "statistic")
    )
    grouping_value = (
        F.when(is_sum, None)
        .when(F.col("statistic") == P99, F.col("value"))
        .otherwise(unknown_statistic_error)
    )
    return materialize(
        weighted_samples.withColumn("level", grouping_value)
        .groupBy(key, "statistic", "period_start", "level")
        .agg(
            F.coalesce("level", F.sum("value")).alias("value"),
            F.sum("weight").alias("weight"),
        )
        .drop("level")
    )


def compute_monitor_values(preaggregated: DataFrame, key: str) -> DataFrame:
    """Compute ``sample_count`` and the statistic's ``value`` per monitor and non-empty period."""
    # Sums are pre-aggregated to a single value, so taking the p99 returns them unchanged.
    values = exact_quantile(
        preaggregated, ["period_start", key], F.col("value"), F.col("weight"), 0.99
    )
    return values.select(
        key, "period_start", "sample_count", F.col("quantile").alias("value")
    )


def dashboard_lines(samples: DataFrame, chart_series: DataFrame) -> DataFrame:
    """Compute the data points of every dashboard line in a single scan of the samples."""
    preaggregated = preaggregate_samples(
        match_samples_to_monitors(samples, chart_series, "series_id"), "series_id"
    )
    labels = chart_series.select("series_id", "dashboard", "chart")
    return labels.join(compute_monitor_values(preaggregated, "series_id"), "series_id")
