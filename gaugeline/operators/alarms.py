"""Evaluate alarm rules over metric samples. Rules are defined as table rows, not in code.

A period breaches if its statistic is strictly beyond the threshold, or if it has no samples and
the rule treats missing data as breaching. An alarm is in ``ALARM`` from the period that reaches
the required consecutive breaches, and ``OK`` otherwise. Samples are aggregated per period first,
so window functions process one row per alarm and period, regardless of the sample rate.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.functions.times import MINUTE, SECOND, floor_time, time_sequence, to_utc
from gaugeline.operators.logs import is_error
from gaugeline.operators.metrics import (
    P99,
    SUM,
    preaggregate_samples,
    match_samples_to_monitors,
    compute_monitor_values,
)

# Supported comparison operators and alarm states.
ABOVE = "GreaterThanThreshold"
BELOW = "LessThanThreshold"
OK, ALARM = "OK", "ALARM"


def alarm_states(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Evaluate each rule for every complete period between ``start`` and ``end``, starting in ``OK``."""
    start, end = to_utc(start), to_utc(end)
    samples_in_range = samples.filter((F.col("ts") >= start) & (F.col("ts") < end))
    values = compute_monitor_values(
        preaggregate_samples(
            match_samples_to_monitors(samples_in_range, rules, "alarm"), "alarm"
        ),
        "alarm",
    )
    return evaluate_periods(initialize_rule_state(rules, start), values, end)


def initialize_rule_state(rules: DataFrame, start: datetime) -> DataFrame:
    """Initialize each rule at its first period at or after ``start``, with no prior breaches."""
    aligned_start = floor_time(F.lit(start), F.col("period_seconds"))
    first_period = F.when(
        aligned_start < start, aligned_start + _period_interval()
    ).otherwise(aligned_start)
    return rules.withColumns(
        {"next_period": first_period, "earlier_breaches": F.lit(0).cast("long")}
    )


def evaluate_periods(rules: DataFrame, values: DataFrame, end: datetime) -> DataFrame:
    """Evaluate each rule from its ``next_period`` through the last period completed by ``end``.

    ``earlier_breaches`` is the consecutive breach count carried over from prior periods. Each
    output row has the period's bounds and ``value``, the consecutive ``breaches`` so far, its
    ``state``, the preceding ``old_state``, and the rule's ``notify_ok``.
    """
    period = _period_interval()
    latest_start = F.lit(end) - period
    period_starts = F.when(
        F.col("next_period") <= latest_start,
        F.sequence("next_period", latest_start, period),
    )
    value = F.col("value")
    threshold = F.col("threshold")
    comparison = F.col("comparison")
    is_breach = (
        F.when(value.isNull(), F.col("missing_breaches"))
        .when(comparison == ABOVE, value > threshold)
        .when(comparison == BELOW, value < threshold)
        .otherwise(F.raise_error(F.concat(F.lit("unknown comparison: "), comparison)))
    )
    last_non_breach_index = F.max(F.when(~is_breach, F.col("index"))).over(
        cumulative_window(_alarm_window())
    )
    consecutive_breaches = F.col("index") - F.coalesce(
        last_non_breach_index, -1 - F.col("earlier_breaches")
    )
    previous_breaches = F.coalesce(
        F.lag("breaches").over(_alarm_window()), "earlier_breaches"
    )

    def to_state(breach_count: Column) -> Column:
        return F.when(breach_count >= F.col("evaluation_periods"), ALARM).otherwise(OK)

    return (
        rules.select("*", F.posexplode(period_starts).alias("index", "period_start"))
        .join(
            values.select("alarm", "period_start", "value"),
            ["alarm", "period_start"],
            "left",
        )
        .withColumn("breaches", consecutive_breaches)
        .select(
            "alarm",
            "period_start",
            (F.col("period_start") + period).alias("period_end"),
            "value",
            "breaches",
            to_state(previous_breaches).alias("old_state"),
            to_state(F.col("breaches")).alias("state"),
            "notify_ok",
        )
    )


def evaluate_threshold_alarms(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the state history of error alarms, which trigger on a sum above a threshold."""
    threshold_rules = rules.filter(
        (F.col("statistic") == SUM) & (F.col("comparison") == ABOVE)
    )
    return _select_history_columns(alarm_states(samples, threshold_rules, start, end))


def evaluate_lag_alarms(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the state history of lag alarms, which monitor a p99 statistic."""
    return _select_history_columns(
        alarm_states(samples, rules.filter(F.col("statistic") == P99), start, end)
    )


def evaluate_stall_alarms(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the state history of stall alarms, which trigger on a sum below a threshold."""
    stall_rules = rules.filter(
        (F.col("statistic") == SUM) & (F.col("comparison") == BELOW)
    )
    return _select_history_columns(alarm_states(samples, stall_rules, start, end))


def get_state_transitions(states: DataFrame) -> DataFrame:
    """Return all transitions. ``notified`` is true on entering ``ALARM``, or on recovery if ``notify_ok``."""
    return states.filter(_is_state_change()).select(
        "alarm",
        "period_start",
        "old_state",
        F.col("state").alias("new_state"),
        ((F.col("state") == ALARM) | F.col("notify_ok")).alias("notified"),
    )


def alarm_notifications(states: DataFrame) -> DataFrame:
    """Return the state transitions that trigger a notification."""
    return get_state_transitions(states).filter("notified").drop("notified")


def alarm_status(states: DataFrame) -> DataFrame:
    """Return each alarm's latest period and state, and when it entered that state (``since``)."""
    last_change = F.max(F.when(_is_state_change(), F.col("period_start")))
    return states.groupBy("alarm").agg(
        F.max_by("state", "period_start").alias("state"),
        F.max("period_start").alias("period_start"),
        F.coalesce(last_change, F.min("period_start")).alias("since"),
    )


def alarm_incidents(states: DataFrame, logs: DataFrame) -> DataFrame:
    """Group consecutive ``ALARM`` periods into incidents and count errors logged by any function in each.

    Periods start on whole seconds, so errors are counted per second and joined to incidents on
    the minute. This turns a range join into an equi-join with a range check.
    """
    incident_key = ["alarm", "started_at", "ended_at", "ongoing"]
    incidents = (
        states.withColumn(
            "run",
            F.count_if(_is_state_change()).over(cumulative_window(_alarm_window())),
        )
        .withColumn("is_last", F.lead("period_start").over(_alarm_window()).isNull())
        .filter(F.col("state") == ALARM)
        .groupBy("alarm", "run")
        .agg(
            F.min("period_start").alias("started_at"),
            F.max("period_end").alias("ended_at"),
            F.max("is_last").alias("ongoing"),
        )
    )
    error_counts = (
        logs.filter(is_error())
        .groupBy(floor_time("ts", SECOND).alias("second"))
        .count()
        .withColumn("minute", floor_time("second", MINUTE))
    )
    last_second = F.col("ended_at") - SECOND
    minutes = time_sequence(floor_time("started_at", MINUTE), last_second, MINUTE)
    in_incident = F.col("second").between(F.col("started_at"), last_second)
    return (
        incidents.withColumn("minute", F.explode(minutes))
        .join(error_counts, "minute", "left")
        .groupBy(*incident_key)
        .agg(
            F.sum(F.when(in_incident, F.col("count")).otherwise(0)).alias(
                "error_entries"
            )
        )
    )


def _select_history_columns(states: DataFrame) -> DataFrame:
    return states.select("alarm", "period_start", "value", "state")


def _period_interval() -> Column:
    return F.col("period_seconds") * F.lit(SECOND)


def _is_state_change() -> Column:
    return F.col("state") != F.col("old_state")


def _alarm_window() -> WindowSpec:
    return Window.partitionBy("alarm").orderBy("period_start")
