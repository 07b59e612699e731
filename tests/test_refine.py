"""Tests for transforming raw events into readings. Invalid events are synthetic test data."""

from datetime import UTC, datetime

import pytest

from gaugeline import schemas
from gaugeline.operators import refine
from tests.support import (
    NAN,
    NOW,
    column,
    collect_dicts,
    make_raw_event,
    make_reading,
    table,
    collect_tuples,
)

REASON_BY_EVENT = [
    (make_raw_event("ordinary"), None),
    (make_raw_event(""), None),
    (make_raw_event("on the bounds", lat=-90.0, lon=180.0), None),
    (make_raw_event("not a number", metrics={"tilt": NAN}), None),
    (make_raw_event(None, at="junk"), "device_id"),
    (make_raw_event("no time", at=None), "timestamp"),
    (make_raw_event("junk time", at="unsynced", lat=91.0), "timestamp"),
    (make_raw_event("no value", metrics={"tilt": None}, lat=91.0), "metric_value"),
    (make_raw_event("past the pole", lat=90.0001, lon=None), "latitude"),
    (make_raw_event("latitude not a number", lat=NAN), "latitude"),
    (make_raw_event("nowhere", location=None), "latitude"),
    (make_raw_event("past the date line", lon=-180.5), "longitude"),
    (make_raw_event("null metrics", metrics=None), "no_metrics"),
    (make_raw_event("empty metrics", at="junk", metrics={}), "no_metrics"),
]


@pytest.fixture
def raw(spark):
    return table(spark, [event for event, _ in REASON_BY_EVENT], schemas.RAW_TABLE)


def test_explodes_events_into_one_reading_per_metric_and_keeps_duplicates(spark):
    event = make_raw_event(
        metrics={"temperature": 4.0, "co2_ppm": 500.0, "broken": None}
    )
    expected = [
        make_reading(value=4, processed_at=NOW),
        make_reading(value=500, metric="co2_ppm", processed_at=NOW),
    ]
    assert (
        collect_dicts(refine.refine(table(spark, [event] * 2, schemas.RAW_TABLE)))
        == expected * 2
    )


def test_parses_only_iso_8601_timestamps(spark):
    new_year = datetime(2026, 1, 1, tzinfo=UTC)
    expected = {
        "2026-01-01T00:00:00Z": new_year,
        "2026-01-01 00:00:00": new_year,
        "20260101T000000Z": new_year,
        "20260101T0100+01": new_year,
        "2026-01-01T00:00:07,5Z": new_year.replace(second=7, microsecond=500_000),
        "2026-01-01T05:30+05:30": new_year,
        "2025-12-31T19:00:00.000-0500": new_year,
        "2026-01-01T00:00:00.000001+00:00": new_year.replace(microsecond=1),
        **dict.fromkeys(
            ["", "2026", "12:30:00", "1767225600", "01/01/2026 00:00", "now"]
        ),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "2026-01-01T00:00:00 Europe/Oslo"]),
    }
    events = table(
        spark, [make_raw_event(text, at=text) for text in expected], schemas.RAW_TABLE
    )
    assert (
        dict(
            collect_tuples(
                refine.parse_timestamps(events), "device_id", "event_timestamp"
            )
        )
        == expected
    )


def test_readings_are_partitioned_by_utc_event_date(spark):
    late_events = table(
        spark, [make_raw_event(at="2026-01-01T09:00:00+10:00")], schemas.RAW_TABLE
    )
    assert collect_tuples(refine.refine(late_events), "year", "month", "day") == [
        ("2025", "12", "31")
    ]


def test_only_valid_readings_are_kept(raw):
    valid_device_ids = [
        event["device_id"] for event, reason in REASON_BY_EVENT if reason is None
    ]
    assert column(refine.refine(raw), "device_id") == valid_device_ids


def test_rejection_reason_is_first_failed_check(raw):
    expected = [
        (event["device_id"], reason) for event, reason in REASON_BY_EVENT if reason
    ]
    assert (
        collect_tuples(refine.get_rejected_readings(raw), "device_id", "reason")
        == expected
    )


def test_events_without_metrics_count_as_read_but_not_dropped_or_valid(raw):
    assert collect_dicts(refine.quality_counts(raw)) == [
        {"records_read": 14, "rows_dropped": 8, "rows_valid": 4}
    ]
