"""Reports on the readings table: activity, districts, trends and processing health.

``as_of`` is the reference time and defaults to now. Lookback windows have no upper bound, so
future-dated readings caused by clock skew are included. Counts refer to readings: an event counts
once per metric. Every report is a pruned scan with partial aggregation before the shuffle.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import stable_round
from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    between_days,
    folder_day,
    in_year,
    on_day,
    at_or_after,
)
from gaugeline.functions.times import DAY, HOUR, MINUTE, elapsed, floor_time, to_utc


def latency_seconds() -> Column:
    """Return event-to-processing latency in whole seconds, or null if ``processed_at`` is null."""
    return elapsed("event_timestamp", "processed_at")


def hour_bucket() -> Column:
    """Return the event timestamp truncated to the hour."""
    return floor_time("event_timestamp", HOUR).alias("hour_bucket")


def event_date() -> Column:
    """Return the date of the event timestamp."""
    return F.to_date("event_timestamp").alias("event_date")


def processed_row_count(readings: DataFrame) -> DataFrame:
    """Return the row count for the post-load check."""
    return readings.agg(F.count("*").alias("cnt"))


def device_summary(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Summarize today's devices, readings, latest event and mean across metrics by device type."""
    return (
        readings.filter(on_day(to_utc(as_of)))
        .groupBy("device_type")
        .agg(
            F.count_distinct("device_id").alias("device_count"),
            F.count("*").alias("total_readings"),
            F.max("event_timestamp").alias("last_seen"),
            F.avg("metric_value").alias("avg_metric_value"),
        )
        .orderBy(F.desc("total_readings"))
    )


def device_overview(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return today's device count, reading count and latest event time per device type."""
    column_mapping = {"total_readings": "total_events", "last_seen": "last_event"}
    return (
        device_summary(readings, as_of)
        .drop("avg_metric_value")
        .withColumnsRenamed(column_mapping)
    )


def district_metric_stats(
    readings: DataFrame, as_of: datetime | None = None, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Compute the mean, minimum and maximum of each metric by district and device type."""
    return (
        readings.filter(at_or_after(to_utc(as_of) - lookback))
        .groupBy("district", "device_type", "metric_name")
        .agg(
            stable_round(F.avg("metric_value"), 2).alias("avg_val"),
            stable_round(F.min("metric_value"), 2).alias("min_val"),
            stable_round(F.max("metric_value"), 2).alias("max_val"),
            F.count("*").alias("sample_count"),
        )
        .orderBy(F.asc_nulls_last("district"), F.desc("avg_val"))
    )


def district_heatmap(
    readings: DataFrame, as_of: datetime | None = None, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Return ``district_metric_stats`` with the column names the heatmap expects."""
    column_mapping = {f"{stat}_val": f"{stat}_value" for stat in ("avg", "min", "max")}
    return district_metric_stats(readings, as_of, lookback).withColumnsRenamed(
        column_mapping
    )


def top_districts(
    readings: DataFrame,
    as_of: datetime | None = None,
    metric: str = "temperature",
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` districts by this year's mean of ``metric``, breaking ties by name."""
    return (
        readings.filter(in_year(to_utc(as_of).year) & (F.col("metric_name") == metric))
        .groupBy("district")
        .agg(stable_round(F.avg("metric_value"), 2).alias("avg_metric"))
        .orderBy(F.desc("avg_metric"), F.asc_nulls_last("district"))
        .limit(k)
    )


def hourly_volume(
    readings: DataFrame, as_of: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Count readings per hour and device type. Hours with no readings are omitted."""
    return (
        readings.filter(at_or_after(to_utc(as_of) - lookback))
        .groupBy(hour_bucket(), "device_type")
        .agg(F.count("*").alias("event_count"))
        .orderBy("hour_bucket", F.desc("event_count"))
    )


def bucketed_average(
    readings: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = 6 * HOUR,
    minutes: int = 15,
) -> DataFrame:
    """Average each metric over tumbling windows, newest first."""
    bucket_col = f"bucket_{minutes}m"
    return (
        readings.filter(at_or_after(to_utc(as_of) - lookback))
        .groupBy(
            floor_time("event_timestamp", minutes * MINUTE).alias(bucket_col),
            "metric_name",
        )
        .agg(
            stable_round(F.avg("metric_value"), 3).alias("avg_value"),
            F.count("*").alias("samples"),
        )
        .orderBy(F.desc(bucket_col))
    )


def day_over_day(
    readings: DataFrame, as_of: datetime | None = None, metric: str = "co2_ppm"
) -> DataFrame:
    """Compare a metric's hourly means today with the same hours yesterday, in a single scan.

    ``delta`` is computed from the rounded means, so it is consistent with the displayed values.
    """
    today = to_utc(as_of).date()

    def avg_for_day(day: date) -> Column:
        return stable_round(F.avg(F.when(on_day(day), F.col("metric_value"))), 2)

    return (
        readings.filter(
            between_days(today - DAY, today) & (F.col("metric_name") == metric)
        )
        .groupBy(F.hour("event_timestamp").cast("long").alias("hr"))
        .agg(
            avg_for_day(today).alias("avg_today"),
            avg_for_day(today - DAY).alias("avg_yesterday"),
        )
        .filter(F.col("avg_today").isNotNull())
        .withColumn(
            "delta", stable_round(F.col("avg_today") - F.col("avg_yesterday"), 2)
        )
        .orderBy("hr")
    )


def device_day_average(readings: DataFrame, day: date) -> DataFrame:
    """Compute the mean per device and metric for ``day``, scanning only that partition."""
    return (
        readings.filter(on_day(day))
        .groupBy("device_id", "metric_name")
        .agg(F.avg("metric_value").alias("avg_val"))
    )


def hourly_latency(
    readings: DataFrame, as_of: datetime | None = None, lookback: timedelta = 2 * DAY
) -> DataFrame:
    """Return reading count, device count and processing latency per hour, newest first."""
    return (
        readings.filter(at_or_after(to_utc(as_of) - lookback))
        .groupBy(hour_bucket())
        .agg(
            *volume_aggregates(),
            stable_round(F.avg(latency_seconds()), 1).alias("avg_latency_secs"),
            F.max(latency_seconds()).alias("max_latency_secs"),
        )
        .orderBy(F.desc("hour_bucket"))
    )


def processing_health(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return today's reading count, device count and mean latency per hour and device type."""
    mean_latency = stable_round(F.avg(latency_seconds()), 1)
    return (
        readings.filter(on_day(to_utc(as_of)))
        .groupBy(hour_bucket(), "device_type")
        .agg(*volume_aggregates(), mean_latency.alias("avg_processing_latency_secs"))
        .orderBy(F.desc("hour_bucket"), F.desc("record_count"))
    )


def daily_volume(readings: DataFrame, days: int = 30) -> DataFrame:
    """Return reading count, device count and estimated size for the latest ``days`` partitions.

    Size is measured on the values cast to strings. The partitions are first identified from
    directory names, so older ones are not scanned.
    """
    size_mb = F.sum(F.octet_length(F.col("metric_value").cast("string"))) / 2**20
    return (
        readings.filter(between_days(_find_cutoff_date(readings, days)))
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(*volume_aggregates(), stable_round(size_mb, 2).alias("est_mb"))
        .orderBy(*map(F.desc, DATE_PARTITION_COLUMNS))
        .limit(days)
    )


def _find_cutoff_date(readings: DataFrame, days: int) -> date | None:
    """Return the oldest of the latest ``days`` non-empty dates, or None if there are fewer."""
    partition_dates = sorted(
        set(map(folder_day, readings.inputFiles())) - {None}, reverse=True
    )
    # A partition may be empty or filtered out, so check each cutoff and widen the range if needed.
    for cutoff in [*partition_dates[days - 1 :: max(days, 1)], None]:
        partitions = (
            readings.filter(between_days(cutoff))
            .select(*DATE_PARTITION_COLUMNS)
            .distinct()
        )
        latest = partitions.orderBy(*map(F.desc, DATE_PARTITION_COLUMNS)).take(days)
        if latest and len(latest) == days:
            return date(*map(int, latest[-1]))
    return None


def summarize_partitions(readings: DataFrame) -> DataFrame:
    """Return reading count, device count and latest event time per partition."""
    last_event = F.max("event_timestamp").alias("last_event")
    return readings.groupBy(*DATE_PARTITION_COLUMNS).agg(
        *volume_aggregates(), last_event
    )


def series_inventory(readings: DataFrame) -> DataFrame:
    """Return reading count, maximum value and latest event time per device, district and metric."""
    return readings.groupBy("device_id", "district", "metric_name").agg(
        F.count("*").alias("reading_count"),
        F.max("metric_value").alias("max_value"),
        F.max("event_timestamp").alias("last_seen"),
    )


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for ``record_count`` and an exact ``unique_devices`` count."""
    return [
        F.count("*").alias("record_count"),
        F.count_distinct("device_id").alias("unique_devices"),
    ]
