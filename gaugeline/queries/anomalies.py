"""Anomaly detection and baseline statistics queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import anomalies, baselines
from gaugeline.queries import fragments as sql
from gaugeline.queries.settings import AS_OF
from gaugeline.sources.snapshot import load


def _top_anomalies_sql(readings_table: str, baseline_table: str) -> str:
    return f"""
SELECT device_id, device_type, district, metric_name, metric_value, mean_val, stddev_val,
       {sql.rounded("z", 2)} AS z_score, event_timestamp
FROM (SELECT *, abs(metric_value - mean_val) / stddev_val AS z
      FROM {readings_table} JOIN {sql.compute_baselines(baseline_table)} USING (device_type, metric_name))
WHERE isfinite(z) AND z > 2
ORDER BY z_score DESC, device_id, metric_name, event_timestamp, metric_value, device_type, district
LIMIT 100
"""


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 z-score anomalies of the last 24 hours, scored per device type and metric."""
    return anomalies.zscore_anomalies(load(spark, data_dir, "readings"), AS_OF)


ZSCORE_ANOMALIES_SQL = f"""
SELECT device_id, device_type, district, metric_name, {sql.rounded("metric_value", 3)} AS raw_value,
       {sql.rounded("mean_val", 3)} AS mean_val, {sql.rounded("stddev_val", 3)} AS stddev_val,
       z_score, event_timestamp
FROM ({_top_anomalies_sql(sql.recent_readings("24 HOUR"), sql.recent_readings("24 HOUR"))})
"""


def zscore_anomalies_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 z-score anomalies across all history, using the current year's baseline."""
    return anomalies.zscore_anomalies_year(load(spark, data_dir, "readings"), AS_OF)


ZSCORE_ANOMALIES_YEAR_SQL = _top_anomalies_sql(
    "readings", "(SELECT * FROM readings WHERE year = '2026')"
)


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from the last two hours that exceed three times their series' rolling average."""
    return anomalies.spike_detection(load(spark, data_dir, "readings"), AS_OF)


SPIKE_DETECTION_SQL = f"""
SELECT *, {sql.rounded("metric_value / rolling_avg", 2)} AS spike_ratio
FROM {sql.detect_spikes(sql.recent_readings("2 HOUR"))}
"""


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using the median absolute deviation per device type, metric and hour of day."""
    return anomalies.seasonal_anomalies(load(spark, data_dir, "readings"))


SEASONAL_ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT *, median(metric_value) OVER (
                  PARTITION BY device_type, metric_name, hour(event_timestamp)) AS median_val
    FROM {sql.SCORABLE_READINGS}),
scaled AS (
    SELECT *, median(abs(metric_value - median_val)) OVER (
                  PARTITION BY device_type, metric_name, hour(event_timestamp)) AS mad
    FROM centred)
SELECT device_id, device_type, metric_name, event_timestamp, metric_value, median_val, mad,
       0.6745 * abs(metric_value - median_val) / mad AS score
FROM scaled WHERE mad > 1e-9 AND score > 3.5
"""


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and standard deviation per device type and metric after iterative sigma clipping."""
    return baselines.clipped_baselines(load(spark, data_dir, "readings"))


CLIPPED_BASELINES_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, device_type, metric_name, metric_value FROM {sql.SCORABLE_READINGS}
    UNION ALL
    SELECT pass + 1, device_type, metric_name, metric_value FROM kept WHERE pass < 10
    WINDOW kind AS (PARTITION BY device_type, metric_name)
    QUALIFY coalesce(abs(metric_value - avg(metric_value) OVER kind)
                     <= 3 * nullif(stddev_samp(metric_value) OVER kind, 0), true)),
passes AS (
    SELECT device_type, metric_name, pass, count(*) AS n, avg(metric_value) AS mean,
           stddev_samp(metric_value) AS deviation
    FROM kept GROUP BY ALL)
SELECT device_type, metric_name, max(n) AS sample_count, min(n) AS kept_count,
       max(mean) FILTER (pass = 10) AS mean_val, max(deviation) FILTER (pass = 10) AS stddev_val,
       (count(DISTINCT n) - 1)::INT AS rounds
FROM passes GROUP BY ALL
"""
