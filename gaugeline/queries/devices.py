"""Device outage, state history, health and time series queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import devices, series, trends, versions
from gaugeline.queries import fragments as sql
from gaugeline.queries.settings import AS_OF, FLEET_METRICS
from gaugeline.sources.snapshot import load

_POINTS_SQL = """(
    SELECT device_id, metric_name, event_timestamp, max(metric_value) AS metric_value
    FROM readings WHERE isfinite(metric_value) GROUP BY ALL)"""


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that have not reported in the last 30 minutes."""
    return devices.stale_devices(load(spark, data_dir, "readings"), AS_OF)


STALE_DEVICES_SQL = f"""
SELECT * FROM (SELECT DISTINCT ON (1, 2, 3) device_id, device_type, district,
                      event_timestamp AS last_seen
               FROM readings ORDER BY last_seen DESC)
WHERE last_seen + INTERVAL 30 MINUTE < {sql.NOW}
"""


def device_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staleness, status, latency and anomalies in one row per device."""
    return devices.device_health_report(load(spark, data_dir, "readings"), AS_OF)


DEVICE_HEALTH_REPORT_SQL = f"""
SELECT device_id, last_seen, last_seen < {sql.NOW} - INTERVAL 30 MINUTE AS is_stale,
       count(event_timestamp) AS recent_readings,
       count(*) FILTER (status = 'degraded') AS degraded_readings,
       max({sql.LATENCY_SECONDS}) AS max_latency_secs,
       count(*) FILTER (abs(metric_value - mean_val) > 2 * stddev_val) AS anomalies
FROM (SELECT device_id, max(event_timestamp) AS last_seen FROM readings GROUP BY ALL)
     LEFT JOIN {sql.recent_readings("24 HOUR")} USING (device_id)
     LEFT JOIN {sql.compute_baselines(sql.recent_readings("24 HOUR"))} USING (device_type, metric_name)
GROUP BY ALL
"""


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's reporting gaps longer than 30 minutes."""
    return devices.device_outages(load(spark, data_dir, "readings"), AS_OF)


DEVICE_OUTAGES_SQL = f"""
WITH gaps AS (
    SELECT device_id, event_timestamp AS silent_from,
           lead(event_timestamp) OVER (PARTITION BY device_id ORDER BY event_timestamp)
               AS silent_until
    FROM readings WHERE event_timestamp <= {sql.NOW})
SELECT *, date_sub('second', silent_from, coalesce(silent_until, {sql.NOW})) AS silent_secs
FROM gaps WHERE silent_from + INTERVAL 30 MINUTE < coalesce(silent_until, {sql.NOW})
"""


def device_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each device's district and status."""
    return devices.device_state_history(load(spark, data_dir, "readings"))


DEVICE_STATE_HISTORY_SQL = """
WITH points AS (
    SELECT DISTINCT ON (device_id, event_timestamp) device_id, event_timestamp, district, status
    FROM readings ORDER BY district DESC NULLS LAST, status DESC NULLS LAST),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp)
            - row_number() OVER (PARTITION BY device_id, district, status ORDER BY event_timestamp)
              AS run
    FROM points),
runs AS (
    SELECT device_id, district, status, run, min(event_timestamp) AS valid_from, count(*) AS n
    FROM numbered GROUP BY ALL)
SELECT device_id, valid_from,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to,
       district, status, n AS event_count
FROM runs
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least six consecutive identical values in a series."""
    return series.stuck_sensors(load(spark, data_dir, "readings"))


STUCK_SENSORS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, metric_name ORDER BY event_timestamp)
            - row_number() OVER (PARTITION BY device_id, metric_name, metric_value
                                 ORDER BY event_timestamp) AS run
    FROM {_POINTS_SQL})
SELECT device_id, metric_name, min(event_timestamp) AS stuck_from,
       max(event_timestamp) AS stuck_until, metric_value, count(*) AS point_count
FROM numbered GROUP BY device_id, metric_name, metric_value, run HAVING point_count >= 6
"""


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 15-minute average at each timestamp in each series."""
    return series.rolling_average(load(spark, data_dir, "readings"))


ROLLING_AVERAGE_SQL = """
SELECT DISTINCT ON (1, 2, 3) device_id, metric_name, event_timestamp,
       count(*) OVER span AS samples, avg(metric_value) OVER span AS rolling_avg
FROM readings WHERE isfinite(metric_value)
WINDOW span AS (PARTITION BY device_id, metric_name ORDER BY epoch_us(event_timestamp)
                RANGE 899999999 PRECEDING)
"""


def series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a 15-minute grid, linearly interpolating gaps of up to 30 minutes."""
    return series.resample(load(spark, data_dir, "readings"))


SERIES_RESAMPLE_SQL = f"""
WITH pairs AS (
    SELECT device_id, metric_name, epoch_us(event_timestamp) AS t0, metric_value AS v0,
           lead(epoch_us(event_timestamp)) OVER series AS t1, lead(metric_value) OVER series AS v1
    FROM {_POINTS_SQL}
    WINDOW series AS (PARTITION BY device_id, metric_name ORDER BY event_timestamp)),
grid AS (
    SELECT device_id, metric_name, t0 AS t, v0 AS value, false AS interpolated
    FROM pairs WHERE t0 % 900000000 = 0
    UNION ALL
    SELECT device_id, metric_name, t, v0 + (v1 - v0) * (t - t0) / (t1 - t0), true
    FROM (SELECT *, unnest(range((t0 // 900000000 + 1) * 900000000, t1, 900000000)) AS t
          FROM pairs WHERE t1 - t0 <= 1800000000))
SELECT device_id, metric_name, make_timestamptz(t) AS grid_time, value, interpolated FROM grid
"""


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean offset from the hourly fleet average and its drift per day."""
    return trends.sensor_drift(load(spark, data_dir, "readings"))


SENSOR_DRIFT_SQL = f"""
SELECT device_id, device_type, metric_name, count(*) AS sample_count, avg(residual) AS mean_offset,
       regr_slope(residual, epoch(event_timestamp - {sql.NOW}) / 86400) AS drift_per_day
FROM (SELECT *, metric_value - avg(metric_value) OVER (
                 PARTITION BY device_type, metric_name, date_trunc('hour', event_timestamp))
                AS residual
      FROM {sql.SCORABLE_READINGS})
GROUP BY ALL HAVING count(DISTINCT event_timestamp) >= 10
"""


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between hourly metric averages in each district."""
    return trends.metric_correlation(load(spark, data_dir, "readings"))


METRIC_CORRELATION_SQL = """
WITH hourly AS (
    SELECT district, metric_name, date_trunc('hour', event_timestamp) AS hour,
           avg(metric_value) AS mean
    FROM readings WHERE isfinite(metric_value) GROUP BY ALL)
SELECT district, a.metric_name AS metric_a, b.metric_name AS metric_b, count(*) AS shared_hours,
       CASE WHEN least(stddev_samp(a.mean), stddev_samp(b.mean)) >= 1e-9
            THEN corr(a.mean, b.mean) END AS correlation
FROM hourly a JOIN hourly b USING (district, hour)
WHERE a.metric_name < b.metric_name GROUP BY ALL HAVING shared_hours >= 24
"""


def time_weighted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted totals and averages per series, excluding gaps over 30 minutes."""
    return series.time_weighted_totals(load(spark, data_dir, "readings"))


TIME_WEIGHTED_TOTALS_SQL = f"""
WITH pairs AS (
    SELECT device_id, metric_name, epoch_us(event_timestamp) AS t1, metric_value AS v1,
           epoch_us(lag(event_timestamp) OVER series) AS t0, lag(metric_value) OVER series AS v0
    FROM {_POINTS_SQL} WINDOW series AS (PARTITION BY device_id, metric_name ORDER BY event_timestamp)),
cut AS (
    SELECT *, greatest(t0, t1 - t1 % 86400000000) AS t, v0 + (v1 - v0) * (t - t0) / (t1 - t0) AS v
    FROM pairs WHERE t1 - t0 <= 1800000000),
stretches AS (
    SELECT device_id, metric_name, t0, (t - t0) / 1e6 AS secs, (v0 + v) / 2 AS mean FROM cut
    UNION ALL SELECT device_id, metric_name, t, (t1 - t) / 1e6, (v + v1) / 2 FROM cut)
SELECT device_id, metric_name, make_timestamp(t0)::DATE AS event_date, sum(secs) AS covered_secs,
       sum(mean * secs) / 3600 AS value_hours, sum(mean * secs) / sum(secs) AS weighted_avg
FROM stretches WHERE secs > 0 GROUP BY ALL
"""


def event_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per event, with a column for each metric in ``FLEET_METRICS``."""
    return versions.event_table(load(spark, data_dir, "readings"), FLEET_METRICS)


_METRIC_COLUMNS = ", ".join(
    f"max(metric_value) FILTER (metric_name = '{name}') AS {name}"
    for name in FLEET_METRICS
)
EVENT_TABLE_SQL = f"""
SELECT device_id, event_timestamp, {_METRIC_COLUMNS},
       count(*) FILTER (metric_name NOT IN {tuple(FLEET_METRICS)}) AS other_metrics
FROM (SELECT DISTINCT ON (device_id, event_timestamp, metric_name) * FROM readings
      ORDER BY processed_at DESC NULLS LAST, metric_value DESC)
GROUP BY ALL
"""
