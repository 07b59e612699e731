"""Detect persistent sensor level shifts, such as after damage, relocation or recalibration."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.numbers import FLOAT_TOLERANCE, SKETCH_ACCURACY
from gaugeline.operators.baselines import BASELINE_KEY, SENSOR_KEY, filter_scorable
from gaugeline.operators.reports import hour_bucket
from gaugeline.plans.materialize import materialize_lookup, materialize

# Weight of the seasonal prior against the hourly fleet median, as a pseudo-count of peer sensors.
_PRIOR_PEERS = 3


def level_shifts(
    readings: DataFrame, window: int = 24, min_points: int = 8, min_effect: float = 4.0
) -> DataFrame:
    """Detect persistent step changes in each sensor's offset from its fleet.

    Readings are aggregated to one point per sensor and hour with data, so series length is bounded
    by the time span. At each point, up to ``window`` points starting there are compared with the
    preceding ones; each side needs ``min_points``. The ``effect_size`` is the absolute ``shift``
    between the two means divided by the pooled standard deviation, penalised for partial windows.

    A shift is reported if it reaches ``min_effect``, is a local maximum, and the next window out on
    each side, where one exists, stays at that side's level. This excludes transient changes, and a
    median filter removes spikes. A steady drift scores below 3.5 because it increases both the
    standard deviation and the shift.
    """
    sensor_window = Window.partitionBy(*SENSOR_KEY).orderBy("shifted_at")
    level_before = F.col("level_before")
    level_after = F.col("level_after")
    abs_shift = F.abs(level_after - level_before)
    pooled_variance = (F.col("variance_before") + F.col("variance_after")) / 2
    noise = F.greatest(F.sqrt(pooled_variance + FLOAT_TOLERANCE), abs_shift / 1000)
    fill_ratio = 2 / (window / F.col("points_before") + window / F.col("points_after"))

    def window_stats(suffix: str, start: int, end: int) -> dict[str, Column]:
        frame = sensor_window.rowsBetween(start, end)
        point_count = F.count("offset").over(frame)
        return {
            f"points_{suffix}": point_count,
            f"level_{suffix}": F.when(
                point_count >= min_points, F.avg("offset").over(frame)
            ),
            f"variance_{suffix}": F.var_pop("offset").over(frame),
        }

    def is_persistent(level: Column, row_offset: int) -> Column:
        outer_level = F.lead(level, row_offset).over(sensor_window)
        return outer_level.isNull() | (F.abs(outer_level - level) < abs_shift / 3)

    peak_window = (
        Window.partitionBy(*SENSOR_KEY)
        .orderBy("position")
        .rangeBetween(-window, window)
    )
    ranking_key = F.struct("effect_size", (-F.col("position")).alias("earliness"))
    return (
        _compute_hourly_offsets(readings)
        .withColumns(
            {
                "offset": _median_filter(sensor_window),
                "position": F.row_number().over(sensor_window),
            }
        )
        .withColumns(
            window_stats("before", -window, -1) | window_stats("after", 0, window - 1)
        )
        .withColumn(
            "lasts",
            is_persistent(level_before, -window) & is_persistent(level_after, window),
        )
        .filter(level_before.isNotNull() & level_after.isNotNull())
        .withColumns(
            {
                "shift": level_after - level_before,
                "effect_size": abs_shift / noise * F.sqrt(fill_ratio),
            }
        )
        .filter(F.col("effect_size") >= min_effect)
        .withColumn("is_peak", ranking_key == F.max(ranking_key).over(peak_window))
        .filter(F.col("is_peak") & F.col("lasts"))
        .select(
            *SENSOR_KEY,
            "shifted_at",
            "level_before",
            "level_after",
            "shift",
            "effect_size",
        )
    )


def _median_filter(sensor_window: WindowSpec) -> Column:
    """Return the median ``offset`` of each point and its two nearest neighbours."""
    offset = F.col("offset")
    left, right = (
        F.coalesce(
            F.lead(offset, step).over(sensor_window),
            F.lead(offset, -2 * step).over(sensor_window),
        )
        for step in (-1, 1)
    )
    return F.greatest(F.least(left, offset), F.least(F.greatest(left, offset), right))


def _compute_hourly_offsets(readings: DataFrame) -> DataFrame:
    """Return each sensor's hourly mean minus the hourly median for its device type and metric.

    A median over few sensors is noisy, so it is shrunk toward a prior: the daily seasonal profile
    adjusted to that date's level. Using a per-date level keeps annual seasonality out of the offsets.
    """
    hourly_means = materialize(
        filter_scorable(readings)
        .groupBy(*SENSOR_KEY, hour_bucket())
        .agg(
            F.avg("metric_value").alias("mean"),
            F.min("event_timestamp").alias("shifted_at"),
        )
    )
    sensor_count = F.col("sensors")
    median = F.col("median")
    seasonality = F.col("shape")

    def weighted_mean_by(period: Column, value: Column) -> Column:
        period_window = Window.partitionBy(*BASELINE_KEY, period)
        return F.sum(value * sensor_count).over(period_window) / F.sum(
            sensor_count
        ).over(period_window)

    median_bounds = F.approx_percentile("mean", [0.499, 0.501], SKETCH_ACCURACY)
    prior = seasonality + weighted_mean_by(
        F.to_date("hour_bucket"), median - seasonality
    )
    expected = ((sensor_count - 1) * median + _PRIOR_PEERS * prior) / (
        sensor_count - 1 + _PRIOR_PEERS
    )
    fleet_baselines = (
        hourly_means.groupBy("hour_bucket", *BASELINE_KEY)
        .agg(
            ((median_bounds[0] + median_bounds[1]) / 2).alias("median"),
            F.count("*").alias("sensors"),
        )
        .withColumn("shape", weighted_mean_by(F.hour("hour_bucket"), median))
        .select("hour_bucket", *BASELINE_KEY, expected.alias("expected"))
    )
    return hourly_means.join(
        materialize_lookup(fleet_baselines), ["hour_bucket", *BASELINE_KEY]
    ).select(
        *SENSOR_KEY, "shifted_at", (F.col("mean") - F.col("expected")).alias("offset")
    )
