"""Reports on activity, districts, trends, volume and coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.summaries import read_device_sketches, store_device_sketches
from gaugeline.operators import coverage, reports, volumes
from gaugeline.operators.refine import refine
from gaugeline.queries import fragments as sql
from gaugeline.queries.settings import AS_OF
from gaugeline.sources.snapshot import load, table_path
from gaugeline.sources.storage import exists, create_unique_dir
from gaugeline.sources.tables import scan_processed, write_processed


def processed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the readings table."""
    return reports.processed_row_count(load(spark, data_dir, "readings"))


PROCESSED_ROW_COUNT_SQL = "SELECT count(*) AS cnt FROM readings"


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's device and reading counts, latest event time and mean per device type."""
    return reports.device_summary(load(spark, data_dir, "readings"), AS_OF)


DEVICE_SUMMARY_SQL = f"""
WITH per_device AS (
    SELECT device_type, device_id, count(*) AS n, sum(metric_value) AS total,
           max(event_timestamp) AS latest
    FROM readings WHERE {sql.TODAY_FILTER} GROUP BY ALL)
SELECT device_type, count(*) AS device_count, sum(n)::BIGINT AS total_readings,
       max(latest) AS last_seen, sum(total) / sum(n) AS avg_metric_value
FROM per_device GROUP BY ALL
"""


def device_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's device count, reading count and latest event time per device type."""
    return reports.device_overview(load(spark, data_dir, "readings"), AS_OF)


DEVICE_OVERVIEW_SQL = f"""
SELECT device_type, device_count, total_readings AS total_events, last_seen AS last_event
FROM ({DEVICE_SUMMARY_SQL})
"""


def _weekly_statistics_sql(readings_sql: str, suffix: str) -> str:
    agg_exprs = ", ".join(
        f"{sql.rounded(f'{name}(metric_value)', 2)} AS {name}_{suffix}"
        for name in ("avg", "min", "max")
    )
    return f"""
SELECT district, device_type, metric_name, {agg_exprs}, count(*) AS sample_count
FROM {readings_sql} WHERE event_timestamp >= {sql.NOW} - INTERVAL 7 DAY GROUP BY ALL
"""


def district_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric by district and device type over the last seven days."""
    return reports.district_metric_stats(load(spark, data_dir, "readings"), AS_OF)


DISTRICT_METRIC_STATS_SQL = _weekly_statistics_sql("readings", "val")


def district_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly district statistics in the schema the heatmap expects."""
    return reports.district_heatmap(load(spark, data_dir, "readings"), AS_OF)


DISTRICT_HEATMAP_SQL = _weekly_statistics_sql("readings", "value")


def raw_to_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly district statistics from raw events, without waiting for the load job."""
    return reports.district_metric_stats(
        refine(load(spark, data_dir, "raw_events")), AS_OF
    )


RAW_TO_DISTRICT_REPORT_SQL = _weekly_statistics_sql(sql.RAW_READINGS, "val")


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five districts with the highest mean temperature this year."""
    return reports.top_districts(load(spark, data_dir, "readings"), AS_OF)


TOP_DISTRICTS_SQL = f"""
SELECT district, {sql.rounded("avg(metric_value)", 2)} AS avg_metric
FROM readings WHERE (year, metric_name) = ('2026', 'temperature')
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per hour and device type over the last 24 hours."""
    return reports.hourly_volume(load(spark, data_dir, "readings"), AS_OF)


HOURLY_VOLUME_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket, device_type,
       count(*) AS event_count
FROM {sql.recent_readings("24 HOUR")} GROUP BY ALL
"""


def bucketed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each metric per 15-minute bucket over the last six hours."""
    return reports.bucketed_average(load(spark, data_dir, "readings"), AS_OF)


BUCKETED_AVERAGE_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS bucket_15m, metric_name,
       {sql.rounded("avg(metric_value)", 3)} AS avg_value, count(*) AS samples
FROM {sql.recent_readings("6 HOUR")} GROUP BY ALL
"""


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare today's hourly mean CO2 with yesterday's."""
    return reports.day_over_day(load(spark, data_dir, "readings"), AS_OF)


DAY_OVER_DAY_SQL = f"""
WITH hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS start,
           {sql.rounded("avg(metric_value)", 2)} AS mean
    FROM readings WHERE metric_name = 'co2_ppm' GROUP BY ALL)
SELECT hour(this.start) AS hr, this.mean AS avg_today, earlier.mean AS avg_yesterday,
       {sql.rounded("this.mean - earlier.mean", 2)} AS delta
FROM hourly this LEFT JOIN hourly earlier ON earlier.start = this.start - INTERVAL 1 DAY
WHERE this.start::DATE = '2026-01-03'
"""


def device_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each device's metrics for 15 June 2025, reading only that day's partition.

    If the snapshot's readings are not partitioned by date, a partitioned copy is written first.
    """
    readings = load(spark, data_dir, "readings")
    if not exists(spark, f"{table_path(data_dir, 'readings')}/year=*"):
        path = create_unique_dir(spark, "readings")
        write_processed(readings, path)
        readings = scan_processed(spark, path)
    return reports.device_day_average(readings, date(2025, 6, 15))


DEVICE_DAY_AVERAGE_SQL = """
SELECT device_id, metric_name, mean(metric_value) AS avg_val
FROM readings WHERE event_timestamp::DATE = '2025-06-15' GROUP BY ALL
"""


def hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, device count and processing latency over the last 48 hours."""
    return reports.hourly_latency(load(spark, data_dir, "readings"), AS_OF)


HOURLY_LATENCY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket, {sql.VOLUME_AGGREGATES},
       {sql.rounded(f"avg({sql.LATENCY_SECONDS})", 1)} AS avg_latency_secs,
       max({sql.LATENCY_SECONDS}) AS max_latency_secs
FROM {sql.recent_readings("48 HOUR")} GROUP BY ALL
"""


def processing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's volume, device count and mean processing latency per hour and device type."""
    return reports.processing_health(load(spark, data_dir, "readings"), AS_OF)


PROCESSING_HEALTH_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_bucket, device_type, {sql.VOLUME_AGGREGATES},
       {sql.rounded(f"avg({sql.LATENCY_SECONDS})", 1)} AS avg_processing_latency_secs
FROM readings WHERE {sql.TODAY_FILTER} GROUP BY ALL
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, device count and estimated size of the latest 30 daily partitions."""
    return reports.daily_volume(load(spark, data_dir, "readings"))


DAILY_VOLUME_SQL = f"""
SELECT year, month, day, {sql.VOLUME_AGGREGATES},
       {sql.rounded("sum(strlen(metric_value::VARCHAR)) / 1048576", 2)} AS est_mb
FROM readings GROUP BY ALL ORDER BY ALL DESC LIMIT 30
"""


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per hour over the last week, flagging hours with no data."""
    return coverage.missing_hours(load(spark, data_dir, "readings"), AS_OF)


MISSING_HOURS_SQL = f"""
SELECT expected_hour, count(event_timestamp) AS record_count,
       if(record_count = 0, 'MISSING', 'OK') AS status
FROM generate_series(TIMESTAMPTZ '2025-12-27 00:00:00+00', TIMESTAMPTZ '2026-01-03 00:00:00+00',
                     INTERVAL 1 HOUR) hours(expected_hour)
     LEFT JOIN {sql.recent_readings("7 DAY")} ON expected_hour = date_trunc('hour', event_timestamp)
GROUP BY expected_hour
"""


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per district and hour over the last week, flagging hours with no data."""
    return coverage.district_coverage(load(spark, data_dir, "readings"), AS_OF)


DISTRICT_COVERAGE_SQL = """
WITH expected AS (
    SELECT district, unnest(range(TIMESTAMPTZ '2025-12-27 14:00:00+00',
               TIMESTAMPTZ '2026-01-03 14:00:00+00', INTERVAL 1 HOUR)) AS expected_hour
    FROM (SELECT DISTINCT district FROM readings WHERE district IS NOT NULL)),
seen AS (
    SELECT district, device_id, date_trunc('hour', event_timestamp) AS expected_hour FROM readings)
SELECT district, expected_hour, count(device_id) AS record_count,
       count(DISTINCT device_id) AS unique_devices, if(record_count = 0, 'MISSING', 'OK') AS status
FROM expected LEFT JOIN seen USING (district, expected_hour) GROUP BY district, expected_hour
"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily device sketches and use them to estimate daily and weekly active devices."""
    path = create_unique_dir(spark, "device-sketches")
    store_device_sketches(load(spark, data_dir, "readings"), path)
    return volumes.active_devices(read_device_sketches(spark, path))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate processing latency quantiles per day and device type."""
    return volumes.latency_quantiles(load(spark, data_dir, "readings"))


def heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that sent at least one percent of a day's readings."""
    return volumes.heavy_hitter_devices(load(spark, data_dir, "readings"))


HEAVY_HITTER_DEVICES_SQL = """
SELECT *, (sum(approx_count) OVER (PARTITION BY event_date))::BIGINT AS day_count
FROM (SELECT event_timestamp::DATE AS event_date, device_id, count(*) AS approx_count
      FROM readings GROUP BY ALL)
QUALIFY approx_count * 100 >= day_count
"""
