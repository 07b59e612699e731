"""Tests for exact quantiles against NumPy, and for estimates against their error bounds."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.operators import metrics, volumes
from gaugeline.plans.quantiles import exact_quantile
from gaugeline.queries import fragments, monitoring, reports
from gaugeline.schemas import DOUBLE, LONG, STRING, struct
from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    data_dir,
    make_reading,
    run_sql,
    sample,
    table,
    collect_tuples,
)

HISTOGRAM = struct(key=STRING, value=DOUBLE, weight=LONG)


def assert_near_rank(estimate: float, sorted_values: list, fraction: float) -> None:
    """Assert that the estimate is within 0.2% rank error of the target quantile."""
    size = len(sorted_values)
    min_rank = max(math.floor((fraction - 0.002) * size), 1)
    max_rank = min(math.ceil((fraction + 0.002) * size) + 1, size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_estimates(
    actual: list[tuple], groups: dict[tuple, list], fractions: list
) -> None:
    """Check each (*key, count, *estimates) row against the sorted values for its key."""
    stat_count = len(fractions) + 1
    assert len(actual) == len(groups)
    for row in actual:
        values, (count, *estimates) = groups[row[:-stat_count]], row[-stat_count:]
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, fraction in zip(estimates, fractions):
            assert_near_rank(estimate, values, fraction)


def query_sorted_groups(snapshot: str, statement: str) -> dict[tuple, list]:
    rows = zip(*run_sql(snapshot, statement).to_pydict().values())
    return {tuple(key): sorted(values) for *key, values in rows}


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("fraction", [0.5, 0.99])
def test_exact_quantile_matches_numpy_on_edge_case_distributions(spark, fraction):
    rng = random.Random(3)
    groups = {
        "spread": [(rng.gauss(0, 1), rng.randint(1, 4)) for _ in range(300)],
        "crowded beside outliers": [(1 + n * 1e-12, 1) for n in range(300)]
        + [(-1e9, 1), (1e9, 1)],
        "two far halves": [(side * 1e6 + n, 1) for side in (0, 1) for n in range(20)],
        "one value": [(2.5, 3)] * 20,
        "single": [(7.0, 1)],
        None: [(float(n), 1) for n in range(10)],
    }
    rows = [
        dict(key=key, value=v, weight=w)
        for key, pairs in groups.items()
        for v, w in pairs
    ]
    expected = []
    for key, pairs in groups.items():
        values = [value for value, weight in pairs for _ in range(weight)]
        expected.append((key, len(values), float(np.quantile(values, fraction))))

    histogram = table(spark, rows, HISTOGRAM)
    actual = collect_tuples(
        exact_quantile(histogram, ["key"], F.col("value"), F.col("weight"), fraction)
    )
    assert_same_rows(
        [(key, n, quantile) for key, n, _, quantile in actual], expected, 1e-14
    )
    for key, _, total, _ in actual:
        assert total == pytest.approx(
            sum(value * weight for value, weight in groups[key])
        )


def test_exact_quantile_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        exact_quantile(
            table(spark, [], HISTOGRAM), ["key"], F.col("value"), F.col("weight"), 99
        )


def test_dense_series_percentile_estimates_ignore_null_and_nan(spark):
    rng = random.Random(5)
    values = [rng.lognormvariate(0, 2) for _ in range(20_000)]
    rows = [sample(NOW, value) for value in [*values, None, NAN]]
    estimates = metrics.approx_period_percentiles(
        table(spark, rows, schemas.METRIC_SAMPLE)
    )
    actual = collect_tuples(estimates, "dims", "sample_count", "p50_value", "p99_value")
    assert_estimates(actual, {("fn=a,zone=x",): sorted(values)}, [0.5, 0.99])


def test_latency_estimates_include_negative_lags_and_null_device_types(spark):
    lags = [-3.9, 0.5, 0.5, 7.2]
    rows = [
        make_reading(device_type=None, processed_at=NOW + timedelta(seconds=lag))
        for lag in lags
    ]
    estimates = volumes.latency_quantiles(
        table(spark, [*rows, make_reading(processed_at=None)])
    )
    assert_estimates(
        collect_tuples(estimates),
        {(NOW.date(), None): [-3, 0, 0, 7]},
        [0.5, 0.95, 0.99],
    )


def test_active_device_estimates_handle_high_cardinality_and_date_gaps(spark):
    devices_by_day = {0: range(30_000), 6: range(20_000, 40_000), 7: ["", ""]}
    rows = [
        make_reading(str(n), NOW + timedelta(days=day))
        for day in devices_by_day
        for n in devices_by_day[day]
    ]
    estimates = volumes.active_devices(
        volumes.build_daily_device_sketches(table(spark, rows))
    )
    assert collect_tuples(estimates.orderBy("event_date").drop("event_date")) == [
        (30_000, pytest.approx(30_000, rel=0.05), pytest.approx(30_000, rel=0.05)),
        (20_000, pytest.approx(20_000, rel=0.05), pytest.approx(40_000, rel=0.05)),
        (2, 1, pytest.approx(20_001, rel=0.05)),
    ]


def test_snapshot_hourly_percentile_estimates_are_within_error_bounds(spark):
    snapshot = data_dir("sf0.01")
    groups = query_sorted_groups(
        snapshot,
        f"""SELECT namespace, metric_name, dims, date_trunc('hour', ts), list(value)
            FROM {fragments.LABELLED_SAMPLES} GROUP BY ALL""",
    )
    actual = collect_tuples(monitoring.approx_period_percentile(spark, snapshot))
    assert_estimates(actual, groups, [0.5, 0.99])


def test_snapshot_latency_estimates_are_within_error_bounds(spark):
    snapshot = data_dir("sf0.1")
    groups = query_sorted_groups(
        snapshot,
        f"""SELECT event_timestamp::DATE, device_type, list({fragments.LATENCY_SECONDS})
            FROM readings WHERE processed_at IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_tuples(reports.approx_latency_quantiles(spark, snapshot))
    assert_estimates(actual, groups, [0.5, 0.95, 0.99])


def test_snapshot_active_device_estimates_are_within_error_bounds(spark):
    snapshot = data_dir("sf0.01")
    devices_by_day = query_sorted_groups(
        snapshot,
        "SELECT event_timestamp::DATE, list(device_id) FROM readings GROUP BY ALL",
    )
    actual = collect_tuples(reports.approx_active_devices(spark, snapshot))
    assert len(actual) == len(devices_by_day)
    for day, count, daily_estimate, weekly_estimate in actual:
        weekly_devices = {
            device
            for age in range(7)
            for device in devices_by_day.get((day - timedelta(age),), [])
        }
        assert count == len(devices_by_day[(day,)])
        assert daily_estimate == pytest.approx(
            len(set(devices_by_day[(day,)])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_devices), rel=0.05, abs=2)
