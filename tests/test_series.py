"""Tests comparing order-dependent operators to a Python reference, with and without slicing."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean

import pytest

from gaugeline.operators import anomalies, devices, series
from gaugeline.plans.slicing import Slicing
from gaugeline.session import MAX_GROUP_ROWS_KEY
from tests.support import (
    INF,
    NAN,
    NOW,
    assert_same_rows,
    column,
    at_minute,
    minutes,
    make_reading,
    table,
    collect_tuples,
)


@pytest.fixture(
    params=[10_000, 100, 5], ids=["whole series", "hours", "finer slices and a flood"]
)
def any_slicing(request, settings):
    """Set the group size limit so ``rows`` is unsliced, time-sliced, or also has duplicates collapsed."""
    settings(MAX_GROUP_ROWS_KEY, request.param)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate readings for one high-volume and two low-volume devices.

    The data includes bursts, gaps, tied timestamps, constant-value runs and duplicates.
    """
    rng = random.Random(7)
    readings = []
    for device, count in (("hub", 400), ("", 60), ("tiny", 3)):
        ts = at_minute(0)
        value = 1.0
        state = ("Alderwick", "active")
        for _ in range(count):
            ts += minutes(rng.choice([0, 0.01, 0.5, 0.5, 5, 15, 30, 45]))
            if rng.random() < 0.25:
                value = rng.choice([0.0, -1.0, 1.0, 2.0, 2.5, 40.0, NAN, INF])
            if rng.random() < 0.2:
                state = rng.choice(["Alderwick", None]), rng.choice(
                    ["active", None, ""]
                )
            readings.append(
                make_reading(device, ts, value, district=state[0], status=state[1])
            )
    readings += [make_reading("hub", at_minute(500), 90)] * 40
    rng.shuffle(readings)
    return readings


def group_by_device(rows: list[dict], finite=False) -> dict[str, list[tuple]]:
    """Return sorted (timestamp, value) pairs per device, with NaN last within each timestamp."""
    grouped = defaultdict(list)
    for row in rows:
        if not finite or math.isfinite(row["metric_value"]):
            grouped[row["device_id"]].append(
                (row["event_timestamp"], row["metric_value"])
            )
    return {
        device: sorted(
            points, key=lambda point: (point[0], math.isnan(point[1]), point[1])
        )
        for device, points in grouped.items()
    }


def find_state_runs(points: dict) -> list[tuple]:
    """Return (state, timestamps) for each run of consecutive equal states."""
    return [
        (state, list(times)) for state, times in groupby(sorted(points), points.get)
    ]


@pytest.mark.usefixtures("any_slicing")
def test_rolling_average(spark, rows):
    expected = []
    for device, points in group_by_device(rows, finite=True).items():
        for end in dict(points):
            window = [value for ts, value in points if end - minutes(15) < ts <= end]
            expected.append((device, "temperature", end, len(window), fmean(window)))
    assert_same_rows(
        collect_tuples(series.rolling_average(table(spark, rows))), expected
    )


@pytest.mark.usefixtures("any_slicing")
def test_spikes(spark, rows):
    expected = []
    for device, points in group_by_device(rows).items():
        for index, (ts, value) in enumerate(points[1:], 1):
            mean = fmean(
                prev_value for _, prev_value in points[max(index - 10, 0) : index]
            )
            if math.isfinite(value + mean) and min(mean, value - 3 * mean) > 1e-9:
                expected.append((device, "temperature", ts, value, mean))
    assert len(expected) > 10
    spikes = anomalies.detect_spikes(
        table(spark, rows).select(*anomalies.SERIES_VALUE_COLUMNS)
    )
    assert_same_rows(collect_tuples(spikes), expected)


@pytest.mark.usefixtures("any_slicing")
def test_stuck_sensors(spark, rows):
    expected = [
        (device, "temperature", times[0], times[-1], value, len(times))
        for device, points in group_by_device(rows, finite=True).items()
        for value, times in find_state_runs(dict(points))
        if len(times) >= 6
    ]
    assert len(expected) > 5
    assert_same_rows(collect_tuples(series.stuck_sensors(table(spark, rows))), expected)


@pytest.mark.usefixtures("any_slicing")
def test_state_history(spark, rows):
    def nulls_first_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in ("district", "status")]

    states = defaultdict(dict)
    for row in sorted(rows, key=nulls_first_key):
        states[row["device_id"]][row["event_timestamp"]] = (
            row["district"],
            row["status"],
        )
    expected = [
        (device, times[0], next_times[0], *state, len(times))
        for device, points in states.items()
        for (state, times), (_, next_times) in pairwise(
            [*find_state_runs(points), (None, [None])]
        )
    ]
    assert_same_rows(
        collect_tuples(devices.device_state_history(table(spark, rows))), expected
    )


def test_resampling(spark, rows):
    grid = [at_minute(15 * step) for step in range(500)]
    expected = []
    for device, points in group_by_device(rows, finite=True).items():
        points = dict(points)
        expected += [(device, ts, points[ts], False) for ts in grid if ts in points]
        for (start, start_value), (end, end_value) in pairwise(points.items()):
            expected += [
                (
                    device,
                    ts,
                    start_value
                    + (end_value - start_value) * ((ts - start) / (end - start)),
                    True,
                )
                for ts in grid
                if start < ts < end <= start + minutes(30)
            ]
    assert_same_rows(
        collect_tuples(series.resample(table(spark, rows)).drop("metric_name")),
        expected,
    )


def test_outages(spark, rows):
    expected = [
        (device, start, end, ((end or NOW) - start) // timedelta(seconds=1))
        for device, points in group_by_device(rows).items()
        for start, end in pairwise([*(ts for ts, _ in points if ts <= NOW), None])
        if (end or NOW) - start > minutes(30)
    ]
    assert_same_rows(
        collect_tuples(devices.device_outages(table(spark, rows), NOW)), expected
    )


def test_spike_must_exceed_multiple_of_positive_mean_within_lookback(spark):
    pairs = {
        "exactly": (0.1, 0.1 * 3),
        "above": (10, 31),
        "from zero": (0, 5),
        "steep": (1, 9),
    }
    rows = [
        make_reading(name, NOW + minutes(n), v)
        for name in pairs
        for n, v in enumerate(pairs[name])
    ]
    rows += [
        make_reading("old history", NOW - minutes(121), 1),
        make_reading("old history", NOW, 50),
    ]
    spikes = anomalies.spike_detection(table(spark, rows), NOW)
    assert collect_tuples(spikes, "device_id", "spike_ratio") == [
        ("steep", 9.0),
        ("above", 3.1),
    ]


def test_slicing_tied_timestamps_by_value_preserves_spikes(spark, settings):
    values = [5.0 ** (n // 12) + n / 100 for n in range(120)] + [NAN, INF, -1]
    rows = [make_reading(value=value) for value in values] + [
        make_reading(at=NOW + minutes(1), value=1e9)
    ]
    readings = table(spark, rows).select(*anomalies.SERIES_VALUE_COLUMNS)
    unsliced_spikes = collect_tuples(anomalies.detect_spikes(readings))
    settings(MAX_GROUP_ROWS_KEY, 20)
    assert (
        len(unsliced_spikes) >= 9 and Slicing.of(readings, series.SERIES_KEY).has_flood
    )
    assert_same_rows(collect_tuples(anomalies.detect_spikes(readings)), unsliced_spikes)


def test_extreme_outlier_causes_no_precision_loss_in_later_averages(spark):
    rows = [
        make_reading(at=at_minute(minute), value=value)
        for minute, value in ((0, 3e38), (16, 1), (17, 2))
    ]
    averages = series.rolling_average(table(spark, rows)).orderBy("event_timestamp")
    assert column(averages, "rolling_avg") == [3e38, 1.0, 1.5]


def test_slice_size_and_count_are_bounded_for_bursty_series(spark, settings):
    settings(MAX_GROUP_ROWS_KEY, 100)
    rows = [make_reading("hub", at_minute(n)) for n in range(600)]
    rows += [
        make_reading("hub", at_minute(90) + timedelta(milliseconds=n))
        for n in range(1000)
    ]
    rows += [make_reading("quiet", at_minute(n)) for n in range(100)]
    readings = table(spark, rows)

    slicing = Slicing.of(readings, ["device_id"])
    sizes = Counter(collect_tuples(slicing.label(readings), "device_id", "_slice"))
    assert sizes.pop(("quiet", None)) == 100
    assert max(sizes.values()) <= 100 and len(sizes) < 100
    assert not slicing.has_flood


@pytest.mark.usefixtures("either_size")
def test_time_weighted_totals_split_at_midnight_and_exclude_long_gaps(spark):
    points = [
        (-10, 10),
        (10, 30),
        (10, 5),
        (20, NAN),
        *((minute, 6) for minute in range(41, 200, 30)),
    ]
    rows = [make_reading(at=at_minute(minute), value=value) for minute, value in points]
    totals = series.time_weighted_totals(table(spark, rows * 2))
    assert_same_rows(
        collect_tuples(totals, "event_date", "covered_secs", "value_hours"),
        [
            (at_minute(-10).date(), 600.0, 2.5),
            (at_minute(0).date(), 9600.0, 25 / 6 + 15),
        ],
    )
