"""Detect anomalous readings against per-metric baselines, hourly baselines or device history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import FLOAT_TOLERANCE, is_finite, stable_round
from gaugeline.functions.partitions import in_year, at_or_after
from gaugeline.functions.times import DAY, HOUR, to_utc
from gaugeline.operators.baselines import (
    BASELINE_KEY,
    compute_hourly_robust_baselines,
    filter_scorable,
    z_score,
    zscore_baselines,
)
from gaugeline.operators.series import SERIES_KEY
from gaugeline.plans.materialize import materialize_lookup
from gaugeline.plans.slicing import Slicing
from gaugeline.plans.timeline import with_preceding_mean

# A normal distribution's median absolute deviation, in standard deviations.
MAD_PER_SIGMA = 0.6745
SERIES_VALUE_COLUMNS = [*SERIES_KEY, "event_timestamp", "metric_value"]


def detect_outliers(
    readings: DataFrame, baselines: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Return finite readings whose ``z_score`` exceeds the threshold. ``readings`` may be a stream."""
    scored = (
        filter_scorable(readings)
        .join(baselines, BASELINE_KEY)
        .withColumn("z_score", z_score())
    )
    return scored.filter(F.col("z_score") > threshold)


def zscore_anomalies(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    threshold: float = 2.0,
    k: int = 100,
) -> DataFrame:
    """Return the top ``k`` recent outliers by z-score, using baselines from the same period."""
    recent = readings.filter(at_or_after(to_utc(as_of) - lookback))
    rounded_columns = {
        name: stable_round(name, 3)
        for name in ("metric_value", "mean_val", "stddev_val")
    }
    top_outliers = _top_k_by_score(
        detect_outliers(recent, zscore_baselines(recent), threshold), k
    )
    return top_outliers.withColumns(rounded_columns).withColumnRenamed(
        "metric_value", "raw_value"
    )


def zscore_anomalies_year(
    readings: DataFrame,
    as_of: datetime | None = None,
    threshold: float = 2.0,
    k: int = 100,
) -> DataFrame:
    """Return the top ``k`` outliers across all history by z-score, using this year's baselines."""
    baselines = zscore_baselines(readings.filter(in_year(to_utc(as_of).year)))
    return _top_k_by_score(detect_outliers(readings, baselines, threshold), k)


def _top_k_by_score(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by rounded score, breaking ties deterministically."""
    id_columns = ["device_id", "device_type", "district", "metric_name"]
    tie_breakers = [*SERIES_VALUE_COLUMNS, "device_type", "district"]
    return (
        scored.withColumn("z_score", stable_round("z_score", 2))
        .select(
            *id_columns,
            "metric_value",
            "mean_val",
            "stddev_val",
            "z_score",
            "event_timestamp",
        )
        .orderBy(F.desc("z_score"), *map(F.asc_nulls_last, tie_breakers))
        .limit(k)
    )


def seasonal_anomalies(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return all readings far from the median for their device type, metric and hour of day.

    The ``score`` is the modified z-score, which is median-based and therefore robust to outliers.
    """
    baselines = materialize_lookup(
        compute_hourly_robust_baselines(readings).filter(F.col("mad") > FLOAT_TOLERANCE)
    )
    score = (
        MAD_PER_SIGMA
        * F.abs(F.col("metric_value") - F.col("median_val"))
        / F.col("mad")
    )
    return (
        filter_scorable(readings)
        .withColumn("hour", F.hour("event_timestamp"))
        .join(baselines, [*BASELINE_KEY, "hour"])
        .withColumn("score", score)
        .filter(F.col("score") > threshold)
        .select(
            "device_id",
            *BASELINE_KEY,
            "event_timestamp",
            "metric_value",
            "median_val",
            "mad",
            "score",
        )
    )


def detect_spikes(
    readings: DataFrame, history: int = 10, factor: float = 3.0
) -> DataFrame:
    """Return readings above ``factor`` times their series' trailing mean, ``rolling_avg``.

    The mean covers up to ``history`` preceding rows, ordered by time and then value, and must be
    positive. Columns other than ``SERIES_VALUE_COLUMNS`` are passed through.
    """
    if factor < 1:
        raise ValueError(f"factor must be at least 1, got {factor}")
    slicing = Slicing.of(
        readings, SERIES_KEY, point=["event_timestamp", "metric_value"]
    )
    sliced = slicing.label(readings)
    if slicing.has_flood:
        # Time slicing cannot split skew caused by duplicate rows. Cap them at ``history`` copies:
        # any further copy is not a spike and does not affect later means.
        capped_copies = F.array_repeat(
            F.lit(0), F.least("count", F.lit(history)).cast("int")
        )
        duplicate_counts = sliced.groupBy(*sliced.columns).count()
        sliced = duplicate_counts.withColumn("count", F.explode(capped_copies)).drop(
            "count"
        )
    with_mean = with_preceding_mean(sliced, slicing, "metric_value", history)
    value = F.col("metric_value")
    mean = F.col("rolling_avg")
    return with_mean.withColumnRenamed("preceding_mean", "rolling_avg").filter(
        is_finite(value)
        & is_finite(mean)
        & (mean > FLOAT_TOLERANCE)
        & (value - factor * mean > FLOAT_TOLERANCE)
    )


def spike_detection(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = 2 * HOUR,
    history: int = 10,
    factor: float = 3.0,
) -> DataFrame:
    """Run ``detect_spikes`` on recent readings, highest ratio first. Older rows do not affect the mean."""
    recent = readings.filter(at_or_after(to_utc(as_of) - lookback)).select(
        *SERIES_VALUE_COLUMNS
    )
    ratio = stable_round(F.col("metric_value") / F.col("rolling_avg"), 2)
    return (
        detect_spikes(recent, history, factor)
        .select(*SERIES_KEY, "metric_value", "event_timestamp", "rolling_avg")
        .withColumn("spike_ratio", ratio)
        .orderBy(F.desc("spike_ratio"))
    )
