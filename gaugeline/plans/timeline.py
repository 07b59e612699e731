"""Rolling means and sums over time series of any size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.functions.times import floor_time, to_micros
from gaugeline.plans.materialize import materialize_lookup
from gaugeline.plans.slicing import TIME, Slicing, filter_split_series
from gaugeline.session import get_max_group_rows

_NUM_VALUE_BUCKETS = 256


def with_preceding_mean(
    labelled: DataFrame, slicing: Slicing, value_column: str, window_size: int
) -> DataFrame:
    """Add ``preceding_mean`` over up to ``window_size`` prior rows, ordered by time, then value."""
    keys = slicing.keys
    if slicing.has_flood:
        labelled = _split_skewed_slices(labelled, keys, value_column)
    rows = labelled.withColumn("_own", F.lit(True))
    if slicing.cuts_any:
        rows = rows.unionByName(
            _get_lookback_rows(labelled, keys, value_column, window_size),
            allowMissingColumns=True,
        )
    lookback_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(TIME, value_column)
        .rowsBetween(-window_size, -1)
    )
    averaged = rows.withColumn(
        "preceding_mean", F.avg(value_column).over(lookback_window)
    )
    return averaged.filter("_own").drop("_slice", "_own")


def _split_skewed_slices(
    labelled: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Split oversized single-timestamp slices (e.g. from a stuck clock) into value buckets."""
    is_skewed_timestamp = (F.count("*") > get_max_group_rows(labelled.sparkSession)) & (
        F.min(TIME) == F.max(TIME)
    )
    bounds = F.approx_percentile(
        value_column,
        [bucket / _NUM_VALUE_BUCKETS for bucket in range(1, _NUM_VALUE_BUCKETS)],
    )
    skewed_slices = (
        filter_split_series(labelled)
        .groupBy(*keys, "_slice")
        .agg(F.when(is_skewed_timestamp, bounds).alias("_bounds"))
        .dropna(subset="_bounds")
    )
    bucket = F.array_size(
        F.filter("_bounds", lambda bound: bound < F.col(value_column))
    )
    bucketed_slice = F.when(
        F.col("_slice").isNotNull(), F.struct("_slice", bucket.alias("band"))
    )
    joined = labelled.join(materialize_lookup(skewed_slices), [*keys, "_slice"], "left")
    return joined.withColumn("_slice", bucketed_slice).select(*labelled.columns)


def _get_lookback_rows(
    labelled: DataFrame, keys: Sequence[str], value_column: str, window_size: int
) -> DataFrame:
    """Return copies of the ``window_size`` rows that precede each slice of a split series."""
    descending_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc(TIME), F.desc(value_column)
    )
    slice_tails = (
        filter_split_series(labelled)
        .withColumn("_age", F.row_number().over(descending_window))
        .filter(F.col("_age") <= window_size)
        .groupBy(*keys, "_slice")
        .agg(F.sort_array(F.collect_list(F.struct(TIME, value_column))).alias("_tail"))
    )
    # Slices are never empty, so the lookback rows lie within the previous ``window_size`` slices.
    lookback_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-window_size, -1)
    )
    lookback_rows = F.slice(
        F.reverse(F.flatten(F.collect_list("_tail").over(lookback_window))),
        1,
        window_size,
    )
    return slice_tails.withColumn("_tail", lookback_rows).select(
        *keys, "_slice", F.inline("_tail"), F.lit(False).alias("_own")
    )


def pair_consecutive_points(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Pair consecutive points per series as ``earlier`` and ``later`` structs of ``time, value``.

    Duplicate timestamps are resolved by keeping the maximum value.
    """
    slicing = Slicing.of(rows, keys)
    point = F.struct(
        F.col(TIME).alias("time"), F.max(value_column).alias("value")
    ).alias("later")
    points = slicing.label(rows).groupBy(*keys, "_slice", TIME).agg(point)
    previous_point = F.lag("later").over(
        Window.partitionBy(*keys, "_slice").orderBy(TIME)
    )
    pairs = points.select(*keys, previous_point.alias("earlier"), "later")
    if slicing.cuts_any:
        previous_slice_end = F.lag(F.max("later")).over(
            Window.partitionBy(*keys).orderBy("_slice")
        )
        cross_slice_pairs = (
            filter_split_series(points)
            .groupBy(*keys, "_slice")
            .agg(previous_slice_end, F.min("later"))
        )
        pairs = pairs.union(cross_slice_pairs.drop("_slice"))
    return pairs.filter(F.col("earlier").isNotNull())


def asof_join(probes: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each probe row to the ``latest`` point in its series at or before its timestamp.

    ``points`` has the keys, the timestamp, and a ``latest`` struct whose first field is that
    timestamp. Ties are resolved by keeping the maximum struct.
    """
    rows = points.unionByName(probes, allowMissingColumns=True)
    slicing = Slicing.of(rows, keys)
    labelled = slicing.label(rows.withColumn("_is_probe", F.col("latest").isNull()))
    latest = F.max("latest").over(Window.partitionBy(*keys, "_slice").orderBy(TIME))
    result = labelled.withColumn("latest", latest).filter("_is_probe")
    if slicing.cuts_any:
        series_window = Window.partitionBy(*keys).orderBy("_slice")
        latest_before_slice = F.max(F.max("latest")).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        forward_fill_values = (
            filter_split_series(labelled)
            .groupBy(*keys, "_slice")
            .agg(latest_before_slice.alias("_carried"))
        )
        result = result.join(
            materialize_lookup(forward_fill_values), [*keys, "_slice"], "left"
        )
        result = result.withColumn("latest", F.coalesce("latest", "_carried"))
    return result.select(*probes.columns, "latest")


def compute_rolling_sums(
    rows: DataFrame, keys: Sequence[str], amount_columns: Sequence[str], span: timedelta
) -> DataFrame:
    """Sum each amount per series over the trailing ``span``, up to and including each timestamp.

    A range frame would recompute the whole sum for every row, which is quadratic in a dense series.
    Instead, time is split into periods of one span, and each row gets an expiry row one span later.
    A window then consists of its period's rows so far plus that period's upcoming expiry rows. Both
    are running sums with no subtraction, so an extreme value cannot corrupt later windows.
    """
    rows = rows.select(*keys, TIME, *amount_columns)
    slicing = Slicing.of(_with_expiry_rows(rows, span), keys)
    points = rows
    if slicing.has_flood:
        points = rows.groupBy(*keys, TIME).agg(
            *(F.sum(name).alias(name) for name in amount_columns)
        )
    elif not slicing.cuts_any:
        # Each series fits in one task, so repartition first to avoid shuffling the expiry rows.
        points = rows.repartition(*keys)

    # With many small groups, a leading hash lets the sort avoid most string comparisons.
    slice_window = Window.partitionBy(
        F.xxhash64(*keys, "_period"), *keys, "_period", "_slice"
    )
    ascending_window = slice_window.orderBy(TIME, "_own")
    descending_window = slice_window.orderBy(F.desc(TIME), F.desc("_own"))
    sums = {
        name: F.sum(_added_amount(name)).over(cumulative_window(ascending_window))
        + F.sum(_expired_amount(name)).over(cumulative_window(descending_window))
        for name in amount_columns
    }
    result = (
        slicing.label(_with_expiry_rows(points, span))
        .withColumns(
            {
                **sums,
                "_is_last": ~F.lead(TIME)
                .over(ascending_window)
                .eqNullSafe(F.col(TIME)),
            }
        )
        .filter(F.col("_own") & F.col("_is_last"))
    )
    if slicing.cuts_any:
        cross_slice_sums = _compute_cross_slice_sums(
            slicing.label(_with_expiry_rows(rows, span)), keys, amount_columns
        )
        result = result.join(
            materialize_lookup(cross_slice_sums), [*keys, "_period", "_slice"], "left"
        )
        result = result.withColumns(
            {
                name: F.col(name) + F.coalesce(f"_outside_{name}", F.lit(0))
                for name in amount_columns
            }
        )
    return result.select(*keys, TIME, *amount_columns)


def _with_expiry_rows(rows: DataFrame, span: timedelta) -> DataFrame:
    """Emit each original row (``_own``) and an expiry row one span later, each with ``_period``."""
    offset_micros = F.when(F.col("_own"), 0).otherwise(to_micros(span))
    return (
        rows.withColumn("_own", F.explode(F.lit([True, False])))
        .withColumn(TIME, F.timestamp_micros(F.unix_micros(TIME) + offset_micros))
        .withColumn("_period", floor_time(TIME, span))
    )


def _added_amount(amount_column: str) -> Column:
    return F.when(F.col("_own"), F.col(amount_column)).otherwise(0)


def _expired_amount(amount_column: str) -> Column:
    return F.when(F.col("_own"), 0).otherwise(F.col(amount_column))


def _compute_cross_slice_sums(
    labelled: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Sum original rows from earlier slices and expiry rows from later slices of each period."""
    period_window = Window.partitionBy(*keys, "_period").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding_slices(amount: Column, order_by: Column) -> Column:
        return F.coalesce(
            F.sum(F.sum(amount)).over(period_window.orderBy(order_by)), F.lit(0)
        )

    def sum_other_slices(name: str) -> Column:
        total = sum_preceding_slices(
            _added_amount(name), F.asc("_slice")
        ) + sum_preceding_slices(_expired_amount(name), F.desc("_slice"))
        return total.alias(f"_outside_{name}")

    return (
        filter_split_series(labelled)
        .groupBy(*keys, "_period", "_slice")
        .agg(*map(sum_other_slices, amount_columns))
    )
