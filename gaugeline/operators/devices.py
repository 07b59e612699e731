"""Per-device outages, activity sessions, state history and health reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.functions.partitions import at_or_after
from gaugeline.functions.times import DAY, MINUTE, elapsed, floor_time, to_utc
from gaugeline.operators.baselines import BASELINE_KEY, z_score, zscore_baselines
from gaugeline.operators.reports import latency_seconds
from gaugeline.plans.runs import find_constant_runs

# A device that is inactive for longer than this is stale.
INACTIVITY_GAP = 30 * MINUTE
# Columns the registry stores from a device's latest reading, in tie-breaking order.
DEVICE_STATE_COLUMNS = ["device_type", "district", "status", "latitude", "longitude"]


def stale_devices(
    readings: DataFrame,
    as_of: datetime | None = None,
    silence: timedelta = INACTIVITY_GAP,
) -> DataFrame:
    """Return devices inactive for longer than ``silence``, least recently seen first.

    Rows are grouped by device, type and district, so an active device is still reported as
    stale in a district it has left.
    """
    return (
        readings.groupBy("device_id", "device_type", "district")
        .agg(F.max("event_timestamp").alias("last_seen"))
        .filter(F.col("last_seen") < to_utc(as_of) - silence)
        .orderBy("last_seen")
    )


def device_health_report(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = DAY,
    silence: timedelta = INACTIVITY_GAP,
    threshold: float = 2.0,
) -> DataFrame:
    """Summarize staleness, status, latency and anomalies per device for maintenance crews.

    Only ``last_seen`` needs data from before the lookback window, so only ids and timestamps
    are read from older partitions.
    """
    as_of = to_utc(as_of)
    recent_readings = readings.filter(at_or_after(as_of - lookback))
    recent_stats = (
        recent_readings.join(zscore_baselines(recent_readings), BASELINE_KEY, "left")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("recent_readings"),
            F.count_if(F.col("status") == "degraded").alias("degraded_readings"),
            F.max(latency_seconds()).alias("max_latency_secs"),
            F.count_if(z_score() > threshold).alias("anomalies"),
        )
    )
    return (
        readings.groupBy("device_id")
        .agg(F.max("event_timestamp").alias("last_seen"))
        .withColumn("is_stale", F.col("last_seen") < as_of - silence)
        .join(recent_stats, "device_id", "left")
        .fillna(0, ["recent_readings", "degraded_readings", "anomalies"])
    )


def compute_activity_spans(readings: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Return the first and last event time and the reading count per device and time bucket.

    A gap longer than ``bucket_width`` cannot fit inside a bucket, so all such gaps are preserved.
    The row count per device is bounded by the number of buckets, regardless of reporting rate.
    """
    return (
        readings.groupBy(
            "device_id", floor_time("event_timestamp", bucket_width).alias("period")
        )
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count("*").alias("reading_count"),
        )
        .drop("period")
    )


def merge_sessions(
    spans: DataFrame,
    silence: timedelta = INACTIVITY_GAP,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Merge activity spans that overlap or are at most ``silence`` apart into sessions."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("resumes", F.col("session_start") - previous_end > silence)
        .withColumn("session", F.count_if("resumes").over(cumulative_window(window)))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
    )


def device_outages(
    readings: DataFrame,
    as_of: datetime | None = None,
    silence: timedelta = INACTIVITY_GAP,
) -> DataFrame:
    """Return each device's gaps longer than ``silence``. Ongoing outages have a null end time."""
    as_of = to_utc(as_of)
    next_start = F.lead("session_start").over(
        Window.partitionBy("device_id").orderBy("session_start")
    )
    gap_end = F.coalesce("silent_until", F.lit(as_of))
    return (
        compute_activity_spans(
            readings.filter(F.col("event_timestamp") <= as_of), silence
        )
        .select(
            "device_id",
            F.col("session_end").alias("silent_from"),
            next_start.alias("silent_until"),
        )
        .filter(gap_end - F.col("silent_from") > silence)
        .withColumn("silent_secs", elapsed("silent_from", gap_end))
    )


def device_state_history(readings: DataFrame) -> DataFrame:
    """Return each device's district and status history as contiguous validity intervals.

    Intervals never overlap. If readings with the same timestamp conflict, the greatest
    (district, status) pair is used. Inactivity does not close an interval.
    """
    return find_constant_runs(
        readings, ["device_id"], F.struct("district", "status")
    ).select(
        "device_id",
        F.col("first_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        "state.*",
        F.col("point_count").alias("event_count"),
    )


def build_registry_entries(readings: DataFrame) -> DataFrame:
    """Return each device's first and last seen times and the state of its latest reading."""
    seen_columns = [
        F.col("event_timestamp").alias(name) for name in ("first_seen", "last_seen")
    ]
    return merge_registry_entries(readings.select("*", *seen_columns))


def merge_registry_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per device. Input order and duplicates do not affect the result."""
    latest = F.max(F.struct("last_seen", "processed_at", *DEVICE_STATE_COLUMNS))
    return (
        entries.groupBy("device_id")
        .agg(F.min("first_seen").alias("first_seen"), latest.alias("latest"))
        .select("device_id", "first_seen", "latest.*")
    )
