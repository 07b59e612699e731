"""Exact quantiles of groups of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize_lookup_with_metrics,
)
from gaugeline.session import get_max_group_rows

_NUM_BINS = 4096


def exact_quantile(
    histogram: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column,
    fraction: float,
) -> DataFrame:
    """Compute ``sample_count``, ``total`` and ``quantile`` (rank ``fraction * (n - 1)``) per group.

    Each histogram row represents ``weight`` samples of one finite ``value``.

    The number of rows a task sorts per group is bounded. For oversized groups, coarse histograms
    first narrow the lower and upper bounds of the quantile. Clamping every value to those bounds
    preserves the quantile and lets partial aggregation collapse the rest of the group into the
    two bounds before the shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    rows = histogram.select(
        *keys,
        value.alias("_value"),
        weight.alias("_weight"),
        (value * weight).alias("total"),
    )

    bounds = _estimate_quantile_bounds(rows, keys, fraction)
    if bounds is not None:
        rows = (
            _join_quantile_bounds(rows, bounds, keys, "left")
            .groupBy(
                *keys, F.least(F.greatest("_value", "_low"), "_high").alias("_value")
            )
            .agg(F.sum("_weight").alias("_weight"), F.sum("total").alias("total"))
        )

    rows = rows.withColumn(
        "total", F.sum("total").over(_unbounded_window(keys, "_value"))
    )
    quantile_bins = _select_quantile_bins(rows, keys, "_value", fraction).groupBy(
        *keys, "sample_count"
    )
    low, high = F.min("_value"), F.max("_value")
    high_weight = (fraction * (F.col("sample_count") - 1)) % 1
    quantile = F.when(low == high, low).otherwise(
        low * (1 - high_weight) + high * high_weight
    )
    return quantile_bins.agg(F.max("total").alias("total"), quantile.alias("quantile"))


def _unbounded_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    """Return a whole-group window, ordered like the running sums so that they share one sort."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _select_quantile_bins(
    bins: DataFrame, keys: Sequence[str], order_by: str, fraction: float
) -> DataFrame:
    """Select the one or two weighted bins per group that contain the ranks around the quantile."""
    window = _unbounded_window(keys, order_by)
    weight_sum = F.sum("_weight")
    ranked = bins.withColumns(
        {
            "_end": weight_sum.over(cumulative_window(window)),
            "sample_count": weight_sum.over(window),
        }
    )
    target_rank = fraction * (F.col("sample_count") - 1)
    start_rank = F.col("_end") - F.col("_weight")
    return ranked.filter(
        (start_rank <= F.ceil(target_rank)) & (F.col("_end") > F.floor(target_rank))
    )


def _estimate_quantile_bounds(
    rows: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame | None:
    """Return quantile bounds ``_low`` and ``_high`` per oversized group, or None if none exist."""
    is_oversized = (F.col("_rows") > get_max_group_rows(rows.sparkSession)) & (
        F.col("_low") < F.col("_high")
    )
    range_aggs = [
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]
    pending_bounds, metrics = materialize_lookup_with_metrics(
        rows.groupBy(*keys).agg(*range_aggs).filter(is_oversized), wide=F.count("*")
    )
    converged_bounds = []
    while metrics["wide"]:
        bins = (
            _join_quantile_bounds(rows, pending_bounds, keys, "inner")
            .groupBy(*keys, _bin_index().alias("_bin"))
            .agg(F.sum("_weight").alias("_weight"), *range_aggs)
        )
        # If the two ranks span two bins, they are the lower bin's max and the upper bin's min.
        endpoints = F.min("_high"), F.max("_low")
        refined_bounds = (
            _select_quantile_bins(bins, keys, "_bin", fraction)
            .groupBy(*keys)
            .agg(
                F.when(F.count("*") == 1, F.max("_rows")).otherwise(0).alias("_rows"),
                F.least(*endpoints).alias("_low"),
                F.greatest(*endpoints).alias("_high"),
            )
        )
        refined_bounds, metrics = materialize_lookup_with_metrics(
            refined_bounds, wide=F.count_if(is_oversized)
        )
        converged_bounds.append(refined_bounds.filter(~is_oversized))
        pending_bounds = refined_bounds.filter(is_oversized)
    if len(converged_bounds) > 1:
        return materialize_lookup(reduce(DataFrame.unionByName, converged_bounds))
    return converged_bounds[0] if converged_bounds else None


def _bin_index() -> Column:
    """Assign values to equal-width bins within the bounds, plus underflow and overflow bins."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    # Scale the values so that the widest possible range does not overflow.
    scale = F.when(F.greatest(F.abs(low), F.abs(high)) > 1, 0.5).otherwise(1.0)
    normalized = (value * scale - low * scale) / (high * scale - low * scale)
    return (
        F.when(value < low, -1)
        .when(value > high, _NUM_BINS + 1)
        .otherwise(F.floor(normalized * _NUM_BINS))
    )


def _join_quantile_bounds(
    rows: DataFrame, bounds: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each row to its group's quantile bounds using null-safe key equality."""
    aliased_bounds = bounds.select(
        "_low", "_high", *(F.col(key).alias(f"_of_{key}") for key in keys)
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys]
    return rows.join(aliased_bounds, join_condition, how).select(
        *rows.columns, "_low", "_high"
    )
