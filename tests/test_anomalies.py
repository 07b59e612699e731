"""Tests for z-scores, robust baselines and trends, using cases that can be verified by hand."""

import statistics
from datetime import timedelta

import pytest

from gaugeline.operators import anomalies, baselines, devices, trends
from tests.support import (
    INF,
    NAN,
    NOW,
    assert_same_rows,
    column,
    collect_dicts,
    make_reading,
    table,
    collect_tuples,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
ONE_OUTLIER = [0] * 9 + [10]


def test_flags_anomalies_only_in_groups_with_valid_baseline(spark):
    rows = [make_reading(value=value) for value in ONE_OUTLIER]
    rows += [make_reading(value=value, device_type=None) for value in ONE_OUTLIER]
    rows += [
        make_reading(value=value, metric="with NaN") for value in [*ONE_OUTLIER, NAN]
    ]
    rows += [
        make_reading(value=value, metric="with infinity")
        for value in [*ONE_OUTLIER, INF]
    ]
    rows += [make_reading(value=0.1, metric="constant")] * 30 + [
        make_reading(metric="single")
    ]
    readings_df = table(spark, rows)

    assert collect_tuples(anomalies.zscore_anomalies(readings_df, NOW)) == [
        ("d1", "air_station", "Alderwick", "temperature", 10.0, 1.0, 3.162, 2.85, NOW)
    ]
    assert column(devices.device_health_report(readings_df, NOW), "anomalies") == [1]


def test_scores_all_history_against_current_year_and_breaks_ties_by_device(spark):
    rows = [make_reading(value=value) for value in (-1, 0, 1)]
    prior_year_values = {"c": 3, "b": 3.001, "a": -3, "at the limit": 2, "broken": INF}
    rows += [
        make_reading(device, NOW - 30 * DAY, value)
        for device, value in prior_year_values.items()
    ]
    top_anomalies_df = anomalies.zscore_anomalies_year(table(spark, rows), NOW, k=2)
    assert collect_tuples(top_anomalies_df, "device_id", "z_score") == [
        ("a", 3.0),
        ("b", 3.0),
    ]


def test_seasonal_anomalies_use_hour_of_day_baseline(spark):
    rows = [
        make_reading(at=NOW - n * DAY, value=value)
        for n, value in enumerate([1, 2, 3, 4, 5, 50])
    ]
    rows += [
        make_reading(at=NOW - HOUR, value=value) for value in (48, 49, 50, 51, NAN)
    ]
    rows += [make_reading(at=NOW - 2 * HOUR, value=value) for value in (7, 7, 7, 900)]
    anomalies_df = anomalies.seasonal_anomalies(table(spark, rows))
    assert_same_rows(
        collect_tuples(anomalies_df, "metric_value", "median_val", "mad", "score"),
        [(50.0, 3.5, 1.5, 0.6745 * 46.5 / 1.5)],
    )


def test_clipping_iterates_until_convergence_or_max_rounds(spark):
    inliers = [1e9 + offset for offset in range(30)]
    values_by_metric = {
        "settles": [*inliers, 1e9 + 1e3],
        "cut short": [*inliers, 1e9 + 1e3, 1e9 + 1e5, 1e9 + 1e7],
        "constant": [0.1] * 5,
        "single": [4.0, NAN],
    }
    rows = [
        make_reading(value=v, metric=name)
        for name, values in values_by_metric.items()
        for v in values
    ]
    clipped_df = baselines.clipped_baselines(table(spark, rows), max_rounds=2).drop(
        "device_type"
    )
    partially_clipped = values_by_metric["settles"]
    assert_same_rows(
        collect_tuples(clipped_df),
        [
            ("settles", 31, 30, statistics.mean(inliers), statistics.stdev(inliers), 1),
            (
                "cut short",
                33,
                31,
                statistics.mean(partially_clipped),
                statistics.stdev(partially_clipped),
                2,
            ),
            ("constant", 5, 5, 0.1, 0.0, 0),
            ("single", 1, 1, 4.0, None, 0),
        ],
    )


def test_drift_is_relative_to_fleet_and_requires_min_distinct_timestamps(spark):
    rows = []
    for day in range(10):
        shared_signal = (day * 7) % 5
        rows += [make_reading("drifting", NOW + day * DAY, shared_signal + day)]
        rows += [make_reading("steady", NOW + day * DAY, shared_signal)]
    rows += [
        make_reading("nine times", NOW + day * DAY, metric="other") for day in range(9)
    ] * 3
    assert_same_rows(
        collect_tuples(
            trends.sensor_drift(table(spark, rows)).drop("device_type", "metric_name")
        ),
        [("drifting", 10, 2.25, 0.5), ("steady", 10, -2.25, -0.5)],
    )


def test_drift_uses_exact_distinct_count_when_lower_bound_is_inconclusive(spark):
    rows = [
        make_reading(f"{count} times", NOW + n * HOUR)
        for count in (69, 70)
        for n in range(count)
    ]
    drift_df = trends.sensor_drift(table(spark, rows * 2), min_times=70)
    assert column(drift_df, "device_id") == ["70 times"]


def test_correlation_requires_overlapping_hours_and_nonzero_variance(spark):
    series_by_metric = {
        "a": range(24),
        "b": range(0, -48, -2),
        "flat": [0.1] * 24,
        "rare": range(23),
    }
    rows = [
        make_reading(at=NOW + hour * HOUR, value=value, metric=name)
        for name, values in series_by_metric.items()
        for hour, value in enumerate(values)
    ]
    correlations = collect_dicts(trends.metric_correlation(table(spark, rows)))
    assert {
        (row["metric_a"], row["metric_b"]): row["correlation"] for row in correlations
    } == {
        ("a", "b"): pytest.approx(-1),
        ("a", "flat"): None,
        ("b", "flat"): None,
    }
