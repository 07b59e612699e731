"""Tests for report edge cases: lookback boundaries, rounding, nulls, NaN and row order."""

from datetime import date, datetime, timedelta, timezone

from gaugeline.operators import coverage, devices, reports, volumes
from tests.support import (
    MIDNIGHT,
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

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def test_overview_counts_todays_readings_by_type_in_descending_order(spark):
    rows = [make_reading(device, device_type=None) for device in ("", "a", "a")]
    rows += [make_reading(at=MIDNIGHT), make_reading("yesterday", MIDNIGHT - TICK)]
    assert collect_tuples(reports.device_overview(table(spark, rows), NOW)) == [
        (None, 2, 3, NOW),
        ("air_station", 1, 1, MIDNIGHT),
    ]


def test_overview_uses_utc_date_regardless_of_reference_timezone(spark):
    next_morning = NOW.astimezone(timezone(12 * HOUR))
    assert (
        reports.device_overview(table(spark, [make_reading()]), next_morning).count()
        == 1
    )


def test_reference_time_defaults_to_current_time(spark):
    rows = [
        make_reading(at=datetime.now(timezone.utc)),
        make_reading(at=NOW - 9000 * DAY),
    ]
    assert column(reports.hourly_volume(table(spark, rows)), "event_count") == [1]


def test_staleness_threshold_is_exclusive_and_applies_per_device_and_district(spark):
    rows = [
        make_reading("on time", NOW - minutes(30)),
        make_reading("stale", NOW - minutes(30) - TICK),
        make_reading("moved", NOW - DAY, district="Old Town"),
        make_reading("moved"),
    ]
    assert column(devices.stale_devices(table(spark, rows), NOW), "device_id") == [
        "moved",
        "stale",
    ]


def test_lookback_includes_lower_bound_and_future_timestamps(spark):
    values_by_time = {NOW - 7 * DAY - TICK: 100, NOW - 7 * DAY: 1, NOW + 400 * DAY: 2}
    rows = [make_reading(at=ts, value=value) for ts, value in values_by_time.items()]
    assert collect_tuples(reports.district_metric_stats(table(spark, rows), NOW)) == [
        ("Alderwick", "air_station", "temperature", 1.5, 1.0, 2.0, 2)
    ]


def test_district_stats_round_half_away_from_zero_and_rank_nan_highest(spark):
    rows = [
        make_reading(value=-1.005, district=None),
        make_reading(value=1.0),
        make_reading(value=1.01),
    ]
    rows += [make_reading(value=value, metric="tilt") for value in (NAN, 3)]
    statistics = reports.district_metric_stats(table(spark, rows), NOW)
    assert repr(
        collect_tuples(statistics, "district", "avg_val", "min_val", "max_val")
    ) == repr(
        [
            ("Alderwick", NAN, 3.0, NAN),
            ("Alderwick", 1.01, 1.0, 1.01),
            (None, -1.01, -1.01, -1.01),
        ]
    )


def test_top_districts_cover_current_year_and_break_rounded_ties_by_name(spark):
    means = {None: 5.004, "b": 5.003, "B": 5.0, "low": 1}
    rows = [
        make_reading(at=NOW - 2 * DAY, value=mean, district=name)
        for name, mean in means.items()
    ]
    rows += [
        make_reading(at=NOW - 3 * DAY, value=99),
        make_reading(value=99, metric="Temperature"),
    ]
    top = reports.top_districts(table(spark, rows), NOW, k=3)
    assert collect_tuples(top) == [("B", 5.0), ("b", 5.0), (None, 5.0)]


def test_time_buckets_are_end_exclusive_and_sorted_descending(spark):
    rows = [
        make_reading(at=at_minute(645) - TICK, value=1),
        make_reading(at=at_minute(645), value=2),
    ]
    averages = reports.bucketed_average(table(spark, rows), NOW)
    assert collect_tuples(averages, "bucket_15m", "avg_value") == [
        (at_minute(645), 2.0),
        (at_minute(630), 1.0),
    ]


def test_day_over_day_subtracts_rounded_means_for_todays_hours(spark):
    values = {60: 1.004, 60 - 1440: 0.006, 120: 5, 180 - 1440: 7}
    rows = [
        make_reading(at=at_minute(n), value=value, metric="co2_ppm")
        for n, value in values.items()
    ]
    assert collect_tuples(reports.day_over_day(table(spark, rows), NOW)) == [
        (1, 1.0, 0.01, 0.99),
        (2, 5.0, None, None),
    ]


def test_latency_truncates_toward_zero_and_ignores_nulls(spark):
    ts = NOW + timedelta(seconds=0.9)
    rows = [
        make_reading(at=ts, processed_at=ts + timedelta(seconds=lag))
        for lag in (1.2, -2.9)
    ]
    rows += [
        make_reading(at=ts, processed_at=None),
        make_reading(at=ts - HOUR, processed_at=None),
    ]
    latency = reports.hourly_latency(table(spark, rows), NOW).drop("hour_bucket")
    assert collect_tuples(latency) == [(3, 1, -0.5, 1), (1, 1, None, None)]


def test_daily_volume_returns_latest_dates_with_data(spark):
    rows = [make_reading(at=NOW - age * DAY) for age in (-1, 40, 400)]
    rows += [make_reading(value=-1.2345678901234567e-100)] * 700
    assert collect_tuples(reports.daily_volume(table(spark, rows), days=3)) == [
        ("2026", "01", "04", 1, 1, 0.0),
        ("2026", "01", "03", 700, 1, 0.02),
        ("2025", "11", "24", 1, 1, 0.0),
    ]


def test_daily_average_propagates_nan(spark):
    rows = [
        make_reading(value=NAN),
        make_reading(value=1),
        make_reading("d2"),
        make_reading("d3", NOW - DAY),
    ]
    averages = reports.device_day_average(table(spark, rows), date(2026, 1, 3))
    assert_same_rows(
        collect_tuples(averages, "device_id", "avg_val"), [("d1", NAN), ("d2", 1.0)]
    )


def test_coverage_hours_are_anchored_at_midnight_but_counts_use_rolling_week(spark):
    rows = [
        make_reading(at=ts)
        for ts in (NOW - 7 * DAY - TICK, NOW - 7 * DAY, at_minute(59), at_minute(60))
    ]
    hours = collect_tuples(coverage.missing_hours(table(spark, rows), NOW))
    assert [hour for hour, _, _ in hours] == [MIDNIGHT - n * HOUR for n in range(169)]
    assert [row for row in hours if row[1:] != (0, "MISSING")] == [
        (MIDNIGHT, 1, "OK"),
        (at_minute(14 * 60) - 7 * DAY, 1, "OK"),
    ]


def test_aligned_coverage_ends_with_the_last_complete_hour(spark):
    rows = [make_reading(at=NOW - age * HOUR - minutes(37)) for age in range(30)]
    hours = coverage.missing_hours(table(spark, rows), NOW, days=1, aligned=True)
    assert collect_tuples(hours) == [
        (at_minute(13 * 60) - n * HOUR, 1, "OK") for n in range(24)
    ]


def test_coverage_includes_districts_without_recent_readings(spark):
    rows = [
        make_reading(at=NOW - HOUR),
        make_reading(at=NOW - 90 * DAY, district=""),
        make_reading(district=None),
    ]
    hours = coverage.district_coverage(table(spark, rows), NOW)
    assert sorted(collect_tuples(hours.groupBy("district", "status").count())) == [
        ("", "MISSING", 168),
        ("Alderwick", "MISSING", 167),
        ("Alderwick", "OK", 1),
    ]


def test_heavy_hitter_threshold_includes_exactly_one_percent(spark):
    rows = (
        [make_reading("hub")] * 197 + [make_reading("")] * 2 + [make_reading("quiet")]
    )
    heavy_hitters = volumes.heavy_hitter_devices(table(spark, rows)).drop("event_date")
    assert sorted(collect_tuples(heavy_hitters)) == [("", 2, 200), ("hub", 197, 200)]
