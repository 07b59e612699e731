"""Runs of consecutive equal states (gaps and islands) in time series of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.plans.slicing import (
    TIME,
    Slicing,
    filter_split_series,
    estimate_task_count,
)


def find_constant_runs(
    rows: DataFrame, keys: Sequence[str], state: Column, min_points: int = 1
) -> DataFrame:
    """Collapse each series into its maximal runs of at least ``min_points`` equal states.

    Each series is deduplicated by timestamp, keeping the maximum state; states must not be null.
    Each run has the keys, ``state``, ``first_time``, ``last_time``, ``point_count`` and
    ``next_time``, the timestamp of the first point after the run.
    """
    slicing = Slicing.of(rows, keys)
    points = _deduplicate_points(rows, slicing, state)
    runs = _find_runs_in_slices(points, keys, keep_single_points=min_points <= 1)
    has_min_points = F.col("point_count") >= min_points
    if slicing.cuts_any:
        runs = _merge_partial_runs(
            runs.filter(F.col("_at_edge") | has_min_points), keys
        )
    return runs.filter(has_min_points).select(
        *keys, "state", "first_time", "last_time", "point_count", "next_time"
    )


def _deduplicate_points(rows: DataFrame, slicing: Slicing, state: Column) -> DataFrame:
    """Keep the maximum ``state`` per series and timestamp, sorting in bounded-size partitions."""
    keys = slicing.keys
    states = slicing.label(rows).select(*keys, "_slice", TIME, state.alias("state"))
    if slicing.has_flood:
        deduplicated = (
            filter_split_series(states)
            .groupBy(*keys, "_slice", TIME)
            .agg(F.max("state"))
        )
        states = states.filter(F.col("_slice").isNull()).union(deduplicated)
    num_partitions = estimate_task_count(rows.sparkSession, slicing.row_count)
    repartitioned = states.repartition(
        num_partitions, *keys, *(["_slice"] if slicing.cuts_any else [])
    )

    # Run detection needs this sort anyway; an aggregate would hold two more copies of each point.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(TIME, F.desc("state"))
    is_first = F.row_number().over(slice_window) == 1
    is_new_timestamp = is_first | ~F.lag(TIME).over(slice_window).eqNullSafe(
        F.col(TIME)
    )
    return (
        repartitioned.withColumn("_is_point", is_new_timestamp)
        .filter("_is_point")
        .drop("_is_point")
    )


def _find_runs_in_slices(
    points: DataFrame, keys: Sequence[str], keep_single_points: bool
) -> DataFrame:
    """Find the runs within each slice, using only the first and last point of each run."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(TIME)
    is_run_start = F.col("_starts")
    is_run_end = F.col("_ends")
    index = F.col("_index")
    flagged = points.withColumns(
        {
            "_starts": _is_state_change(F.lag("state").over(slice_window)),
            "_ends": _is_state_change(F.lead("state").over(slice_window)),
            "_index": F.row_number().over(slice_window).cast("long"),
            "next_time": F.lead(TIME).over(slice_window),
        }
    )

    def is_at_slice_boundary(first_index: Column) -> Column:
        return F.col("_slice").isNotNull() & (
            (first_index == 1) | F.col("next_time").isNull()
        )

    def get_run_start_value(column: str) -> Column:
        return F.when(is_run_start, F.col(column)).otherwise(
            F.lag(column).over(slice_window)
        )

    is_retained_singleton = (
        is_run_start & is_run_end & (is_at_slice_boundary(index) | keep_single_points)
    )
    first_index = F.col("_first_index")
    return (
        flagged.filter((is_run_start != is_run_end) | is_retained_singleton)
        .withColumns(
            {
                "first_time": get_run_start_value(TIME),
                "_first_index": get_run_start_value("_index"),
            }
        )
        .filter(is_run_end)
        .withColumns(
            {
                "point_count": index - first_index + 1,
                "_at_edge": is_at_slice_boundary(first_index),
            }
        )
        .withColumnRenamed(TIME, "last_time")
    )


def _merge_partial_runs(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs that span slices. Only a series' boundary runs are shuffled to a single task."""
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_time")
    return (
        partial_runs.withColumn("_lane", F.when(~F.col("_at_edge"), F.col("_slice")))
        .withColumns(
            {
                "_next": F.coalesce(
                    "next_time", F.lead("first_time").over(merge_window)
                ),
                "_new": (F.col("_first_index") > 1)
                | _is_state_change(F.lag("state").over(merge_window)),
            }
        )
        .withColumn("_run", F.count_if("_new").over(cumulative_window(merge_window)))
        .groupBy(*keys, "_lane", "_run", "state")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("point_count").alias("point_count"),
            F.max_by("_next", "first_time").alias("next_time"),
        )
    )


def _is_state_change(adjacent_state: Column) -> Column:
    """Check whether the adjacent row has a different state or does not exist."""
    return ~F.col("state").eqNullSafe(adjacent_state)
