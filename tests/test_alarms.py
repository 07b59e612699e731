"""Tests for batch and streaming alarm evaluation over ten minutes of metric samples."""

import pytest
from pyspark.errors import PySparkException

from gaugeline import schemas
from gaugeline.operators import alarms
from gaugeline.sources.tables import read_table
from gaugeline.streaming.alarms import STATE_CHANGE, send_heartbeat, watch_alarms
from tests.streams import StreamHarness
from tests.support import (
    column,
    make_log_entry,
    at_minute,
    minutes,
    make_alarm_rule,
    sample,
    table,
    collect_tuples,
)

START, END = at_minute(0), at_minute(10.5)
SUMS_BY_MINUTE = {-1: 6, 0: 6, 1: 6, 2: 5, 3: 6, 5: 6, 8: 6, 9: 6, 10: 0}
SAMPLES = [
    sample(at_minute(minute + offset), total / 2)
    for minute, total in SUMS_BY_MINUTE.items()
    for offset in (0, 0.4)
]
STALL_RULE_OPTIONS = dict(
    comparison="LessThanThreshold", threshold=1, missing_breaches=True, notify_ok=False
)
RULES = [
    make_alarm_rule("errors"),
    make_alarm_rule(
        "lag", statistic="p99", threshold=2.9, period_seconds=300, evaluation_periods=1
    ),
    make_alarm_rule("stall", evaluation_periods=1, **STALL_RULE_OPTIONS),
    make_alarm_rule(
        "unheard", namespace="silent", evaluation_periods=3, **STALL_RULE_OPTIONS
    ),
]
EXPECTED_STATE_CHANGES = [
    ("errors", at_minute(1), "ALARM", True),
    ("errors", at_minute(2), "OK", True),
    ("errors", at_minute(9), "ALARM", True),
    ("lag", at_minute(0), "ALARM", True),
    ("stall", at_minute(4), "ALARM", True),
    ("stall", at_minute(5), "OK", False),
    ("stall", at_minute(6), "ALARM", True),
    ("stall", at_minute(8), "OK", False),
    ("unheard", at_minute(2), "ALARM", True),
]


@pytest.fixture(scope="module")
def rules(spark):
    return table(spark, RULES, schemas.ALARM_RULE)


@pytest.fixture(scope="module")
def samples(spark):
    return table(spark, SAMPLES, schemas.METRIC_SAMPLE)


@pytest.fixture(scope="module")
def states(samples, rules):
    return alarms.alarm_states(samples, rules, START, END)


def test_alarm_requires_consecutive_strict_breaches_within_time_range(states):
    history_df = states.filter("alarm = 'errors'").orderBy("period_start")
    assert column(history_df, "value") == [6, 6, 5, 6, None, 6, None, None, 6, 6]
    assert column(history_df, "state") == ["OK", "ALARM", *["OK"] * 7, "ALARM"]


def test_recovery_notification_requires_notify_ok(states):
    assert (
        sorted(collect_tuples(alarms.get_state_transitions(states).drop("old_state")))
        == EXPECTED_STATE_CHANGES
    )
    notifications = sorted(
        collect_tuples(alarms.alarm_notifications(states).drop("old_state"))
    )
    assert notifications == [
        change[:3] for change in EXPECTED_STATE_CHANGES if change[3]
    ]


def test_status_reports_latest_state_and_its_start_time(states):
    assert sorted(collect_tuples(alarms.alarm_status(states))) == [
        ("errors", "ALARM", at_minute(9), at_minute(9)),
        ("lag", "ALARM", at_minute(5), at_minute(0)),
        ("stall", "OK", at_minute(9), at_minute(8)),
        ("unheard", "ALARM", at_minute(9), at_minute(2)),
    ]


def test_incidents_count_errors_in_half_open_interval(spark, states):
    entries = [
        make_log_entry(at_minute(minute), "ERROR") for minute in (0.999, 1, 1, 1.999, 2)
    ]
    logs_df = table(
        spark, [*entries, make_log_entry(at_minute(1), "error")], schemas.LOG_ENTRY
    )
    incidents_df = alarms.alarm_incidents(states, logs_df).filter(
        "alarm IN ('errors', 'lag')"
    )
    assert sorted(collect_tuples(incidents_df)) == [
        ("errors", at_minute(1), at_minute(2), False, 3),
        ("errors", at_minute(9), at_minute(10), True, 0),
        ("lag", at_minute(0), at_minute(10), True, 5),
    ]


def test_skips_partial_first_period(samples, rules):
    history_df = alarms.evaluate_lag_alarms(samples, rules, at_minute(0.1), END)
    assert collect_tuples(history_df) == [("lag", at_minute(5), 3.0, "ALARM")]


def test_unknown_comparison_raises(spark, samples):
    invalid_rules_df = table(
        spark, [make_alarm_rule(comparison="Above")], schemas.ALARM_RULE
    )
    with pytest.raises(PySparkException, match="unknown comparison: Above"):
        alarms.alarm_states(samples, invalid_rules_df, START, END).collect()


def test_stream_emits_each_state_change_once_when_period_closes(spark, tmp_path, rules):
    def start_query(stream, target, checkpoint):
        return watch_alarms(
            stream, rules, target, checkpoint, START, END, lateness=minutes(1)
        )

    def read_state_changes() -> list[tuple]:
        return sorted(collect_tuples(read_table(spark, harness.target, STATE_CHANGE)))

    harness = StreamHarness(spark, tmp_path, schemas.METRIC_SAMPLE, start_query)
    allowed_late_sample = {**SAMPLES[5], "received_at": at_minute(2.4)}
    dropped_late_sample = sample(at_minute(4), 100, delay=minutes(1.1))

    # Stop the query mid-period, partway through two sequences of consecutive breaches.
    harness.run([*SAMPLES[:5], SAMPLES[6]])
    assert read_state_changes() == []
    harness.run([allowed_late_sample, *SAMPLES[7:], dropped_late_sample])
    harness.repeat_last_batch()
    assert read_state_changes() == [
        change for change in EXPECTED_STATE_CHANGES if change[1] < at_minute(9)
    ]

    send_heartbeat(spark, harness.checkpoint, at_minute(60))
    harness.run()
    assert read_state_changes() == EXPECTED_STATE_CHANGES
