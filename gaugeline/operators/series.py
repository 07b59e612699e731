"""Time series operations. A series is the time-ordered values of one device and metric."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_finite
from gaugeline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    time_sequence,
)
from gaugeline.plans.runs import find_constant_runs
from gaugeline.plans.timeline import pair_consecutive_points, compute_rolling_sums

SERIES_KEY = ["device_id", "metric_name"]


def rolling_average(readings: DataFrame, span: timedelta = 15 * MINUTE) -> DataFrame:
    """Compute the count and mean of finite values over a trailing window, per series and time."""
    sum_columns = {"samples": F.lit(1), "total": F.col("metric_value")}
    finite_readings = readings.filter(is_finite("metric_value")).withColumns(
        sum_columns
    )
    rolling_sums = compute_rolling_sums(
        finite_readings, SERIES_KEY, list(sum_columns), span
    )
    return rolling_sums.withColumn(
        "rolling_avg", F.col("total") / F.col("samples")
    ).drop("total")


def stuck_sensors(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of a constant value in each series, a fault that outlier detection misses.

    Duplicate timestamps resolve to the maximum value. Time gaps do not end a run.
    """
    finite_readings = readings.filter(is_finite("metric_value"))
    return find_constant_runs(
        finite_readings, SERIES_KEY, F.col("metric_value"), min_points
    ).select(
        *SERIES_KEY,
        F.col("first_time").alias("stuck_from"),
        F.col("last_time").alias("stuck_until"),
        F.col("state").alias("metric_value"),
        "point_count",
    )


def resample(
    readings: DataFrame, step: timedelta = 15 * MINUTE, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Resample each series to a regular grid, linearly interpolating gaps of up to ``max_gap``.

    Duplicate timestamps resolve to the maximum value. Interpolation needs only the first and last
    point of each time bucket, so a series is reduced to one row per bucket before sorting.
    """
    time = F.col("event_timestamp").alias("time")
    value = F.col("metric_value")
    buckets = (
        readings.filter(is_finite(value))
        .groupBy(*SERIES_KEY, floor_time("event_timestamp", step).alias("start"))
        .agg(
            F.min(F.struct(time, (-value).alias("negated"))).alias("first"),
            F.max(F.struct(time, value.alias("value"))).alias("last"),
        )
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy(*SERIES_KEY).orderBy("start")),
        )
    )
    left_time = F.col("before.time")
    left_value = F.col("before.value")
    right_time = F.col("first.time")
    right_value = -F.col("first.negated")
    gap_times = time_sequence(floor_time(left_time, step) + step, F.col("start"), step)
    grid_times = F.when(right_time - left_time <= max_gap, gap_times).when(
        right_time == F.col("start"), F.array("start")
    )
    is_interpolated = F.col("grid_time") < right_time
    left_us = F.unix_micros(left_time)
    fraction = (F.unix_micros("grid_time") - left_us) / (
        F.unix_micros(right_time) - left_us
    )
    interpolated_value = F.when(
        is_interpolated, left_value + (right_value - left_value) * fraction
    )
    return buckets.withColumn("grid_time", F.explode(grid_times)).select(
        *SERIES_KEY,
        "grid_time",
        interpolated_value.otherwise(right_value).alias("value"),
        is_interpolated.alias("interpolated"),
    )


def time_weighted_totals(
    readings: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute the covered duration, integral and time-weighted mean per series and date.

    Uses the trapezoidal rule between points at most ``max_gap`` apart; longer gaps are excluded.
    The integral is in value-hours, so watts yield watt-hours. Duplicate timestamps resolve to the
    maximum value.
    """
    pairs = pair_consecutive_points(
        readings.filter(is_finite("metric_value")), SERIES_KEY, "metric_value"
    )
    left_us = F.unix_micros("earlier.time")
    right_us = F.unix_micros("later.time")
    start_us = F.greatest(left_us, F.unix_micros("midnight"))
    end_us = F.least(right_us, F.unix_micros("midnight") + to_micros(DAY))
    mid_fraction = ((start_us - left_us) + (end_us - left_us)) / (
        2 * (right_us - left_us)
    )
    segment_mean = (
        F.col("earlier.value") * (1 - mid_fraction)
        + F.col("later.value") * mid_fraction
    )
    covered_us = F.sum(end_us - start_us)
    integral = F.sum(segment_mean * (end_us - start_us))
    day_starts = time_sequence(
        floor_time("earlier.time", DAY), F.col("later.time"), DAY
    )
    return (
        pairs.filter(right_us - left_us <= to_micros(max_gap))
        .withColumn("midnight", F.explode(day_starts))
        .filter(end_us > start_us)
        .groupBy(*SERIES_KEY, F.to_date("midnight").alias("event_date"))
        .agg(
            (covered_us / to_micros(SECOND)).alias("covered_secs"),
            (integral / to_micros(HOUR)).alias("value_hours"),
            (integral / covered_us).alias("weighted_avg"),
        )
    )
