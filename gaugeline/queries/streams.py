"""Queries that run the streaming jobs against a snapshot.

Each query replays a whole table in two loads, stopping and restarting the job between them, and
returns the job's output table.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    in_year,
    partition_date,
)
from gaugeline.functions.payloads import get_json_string
from gaugeline.jobs.incremental import run_incremental_etl
from gaugeline.operators.anomalies import SERIES_VALUE_COLUMNS
from gaugeline.operators.baselines import filter_scorable, zscore_baselines
from gaugeline.operators.ingest import with_parsed_json
from gaugeline.queries import fragments as sql
from gaugeline.queries.lake import trial_database
from gaugeline.queries.monitoring import JOB_FAILURE_ALERTS_SQL
from gaugeline.queries.settings import ALARMS_START_TIME, AS_OF, LOAD_JOB
from gaugeline.sources.raw_zone import scan_raw_lines
from gaugeline.sources.snapshot import load
from gaugeline.sources.storage import create_unique_dir, temporary_folder
from gaugeline.sources.tables import read_table, scan_processed
from gaugeline.streaming import aggregates, alarms, alerts, intake
from gaugeline.streaming.replay import replay


def _create_job_paths(spark: SparkSession, job_name: str) -> tuple[str, str]:
    """Return unique output and checkpoint paths for a job."""
    root = create_unique_dir(spark, job_name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream into the raw zone and return a summary row per raw line."""
    raw_path, checkpoint = _create_job_paths(spark, "landing")
    for batches in replay(load(spark, data_dir, "stream_batches"), "delivered_at"):
        intake.land_records(batches, raw_path, checkpoint).awaitTermination()
    return with_parsed_json(scan_raw_lines(spark, raw_path), "line").select(
        *DATE_PARTITION_COLUMNS,
        get_json_string("document", "device_id").alias("device_id"),
        get_json_string("document", "timestamp").alias("event_time"),
        get_json_string("document", "processed_at").alias("processed_at"),
        F.size(F.array_distinct(F.json_object_keys("line"))).alias("key_count"),
    )


STREAM_LANDING_SQL = f"""
SELECT {sql.date_parts("delivered_at")}, {sql.extract_json_string("device_id")} AS device_id,
       {sql.extract_json_string("timestamp")} AS event_time,
       {sql.default_time_if_missing("processed_at", sql.extract_json_string("processed_at"), "delivered_at")}
           AS processed_at,
       list_unique(list_append(json_keys(doc), 'processed_at'))::INT AS key_count
FROM {sql.RECORD_DOCUMENTS} WHERE doc IS NOT NULL
"""


def stream_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain all batches as one backlog, a fifth per round, and return each batch's round."""
    raw_path, checkpoint = _create_job_paths(spark, "backlog-drain")
    backlog = load(spark, data_dir, "stream_batches")
    log_path = create_unique_dir(spark, "landed-batches")
    batch_limit = max(math.ceil(backlog.count() / 5), 1)
    for batches in replay(backlog, "delivered_at", loads=1):
        intake.drain_records(
            batches, raw_path, log_path, checkpoint, batch_limit
        ).awaitTermination()
    return read_table(spark, log_path, intake.LANDED_BATCH)


LANDED_BATCHES_SQL = f"""
SELECT batch_id, shard_id,
       ceil(row_number() OVER (ORDER BY delivered_at, batch_id) / ceil(count(*) OVER () / 5))::INT
           AS round_no,
       coalesce(good, 0) AS records_written
FROM stream_batches LEFT JOIN (
    SELECT batch_id, count(doc) AS good FROM {sql.RECORD_DOCUMENTS} GROUP BY ALL) USING (batch_id)
"""


def requests_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API requests into the raw zone, run the incremental ETL and return the readings."""
    target = create_unique_dir(spark, "readings")
    with temporary_folder(spark, "lake") as root, trial_database(spark) as database:
        for requests in replay(load(spark, data_dir, "api_requests"), "received_at"):
            intake.land_requests(
                requests, f"{root}/raw", f"{root}/landing"
            ).awaitTermination()
            run_incremental_etl(
                spark, f"{root}/raw", target, f"{root}/bookmark", database
            )
    return scan_processed(spark, target)


_ACCEPTED_REQUESTS_SQL = f"""(
    SELECT * FROM (SELECT received_at, {sql.parse_json_object("body")} AS doc FROM api_requests)
    WHERE {sql.extract_json_string("device_id")} <> '')"""
_REQUEST_EVENTS_SQL = f"""(
    SELECT * REPLACE (
        {sql.default_time_if_missing("timestamp", "timestamp", "received_at")} AS timestamp,
        {sql.default_time_if_missing("processed_at", "processed_at", "received_at")} AS processed_at)
    FROM {sql.parse_events(_ACCEPTED_REQUESTS_SQL)})"""
REQUESTS_TO_READINGS_SQL = f"SELECT * FROM {sql.refine_events(_REQUEST_EVENTS_SQL)}"


def stream_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stream records, keeping the first delivery of each."""
    target, checkpoint = _create_job_paths(spark, "first-deliveries")
    for batches in replay(load(spark, data_dir, "stream_batches"), "delivered_at"):
        intake.drop_redeliveries(batches, target, checkpoint).awaitTermination()
    return read_table(spark, target, intake.FIRST_DELIVERY)


FIRST_DELIVERIES_SQL = f"""
SELECT DISTINCT ON (shard_id, sequence_number)
       shard_id, sequence_number, batch_id, delivered_at, partition_key, data
FROM {sql.RECORDS} WHERE sequence_number IS NOT NULL ORDER BY delivered_at, batch_id, position
"""


def stream_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operational series' sum and exact p99 per minute, including late samples."""
    target, checkpoint = _create_job_paths(spark, "period-metrics")
    for samples in replay(load(spark, data_dir, "metric_samples"), "received_at"):
        aggregates.track_period_metrics(samples, target, checkpoint).awaitTermination()
    return read_table(spark, target, aggregates.PERIOD_METRICS)


MINUTE_METRICS_SQL = f"""
SELECT namespace, metric_name, dims, date_trunc('minute', ts) AS period_start,
       count(*) AS sample_count, sum(value) AS sum_value, quantile_cont(value, 0.99) AS p99_value
FROM {sql.LABELLED_SAMPLES} GROUP BY ALL
"""


def stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alarm state transitions emitted by the streaming job."""
    samples = load(spark, data_dir, "metric_samples")
    rules = load(spark, data_dir, "alarm_rules")
    target, checkpoint = _create_job_paths(spark, "alarms")
    for is_last, stream in zip(
        (False, True), replay(samples, "received_at"), strict=True
    ):
        if is_last:
            # No more samples will arrive, so advance the watermark to close the remaining periods.
            alarms.send_heartbeat(spark, checkpoint, AS_OF + alarms.ALLOWED_LATENESS)
        query = alarms.watch_alarms(
            stream, rules, target, checkpoint, ALARMS_START_TIME, AS_OF
        )
        query.awaitTermination()
    return read_table(spark, target, alarms.STATE_CHANGE)


_ON_TIME_SAMPLES_SQL = (
    "(SELECT * FROM metric_samples WHERE received_at <= ts + INTERVAL 15 MINUTE)"
)
ALARM_CHANGES_SQL = f"""
SELECT alarm, period_start, state AS new_state, state = 'ALARM' OR notify_ok AS notified
FROM {sql.alarm_states(_ON_TIME_SAMPLES_SQL)} WHERE state <> old_state
"""


def stream_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, error and "records written" entries per log group and minute."""
    target, checkpoint = _create_job_paths(spark, "log-metrics")
    for logs in replay(load(spark, data_dir, "function_logs"), "ts"):
        aggregates.track_log_metrics(logs, target, checkpoint).awaitTermination()
    return read_table(spark, target, aggregates.LOG_METRICS)


LOG_METRICS_SQL = """
SELECT log_group, date_trunc('minute', ts) AS period_start, count(*) AS entry_count,
       count(*) FILTER (message LIKE '%ERROR%') AS error_count,
       count(*) FILTER (message LIKE '%records written%') AS write_count
FROM function_logs GROUP BY ALL
"""


def stream_district_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute averages per district and metric, updated as late readings arrive."""
    columns = [
        "processed_at",
        "event_timestamp",
        "district",
        "metric_name",
        "metric_value",
    ]
    target, checkpoint = _create_job_paths(spark, "district-averages")
    for readings in replay(
        load(spark, data_dir, "readings").select(*columns), "processed_at"
    ):
        aggregates.track_district_averages(
            readings, target, checkpoint
        ).awaitTermination()
    return read_table(spark, target, aggregates.DISTRICT_AVERAGES)


DISTRICT_AVERAGES_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS bucket_15m, district, metric_name,
       count(*) AS samples, avg(metric_value) AS avg_value, max(metric_value) AS max_value
FROM readings WHERE isfinite(metric_value) GROUP BY ALL
"""


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings using a 30-minute inactivity gap."""
    columns = ["processed_at", "event_timestamp", "device_id"]
    target, checkpoint = _create_job_paths(spark, "sessions")
    for readings in replay(
        load(spark, data_dir, "readings").select(*columns), "processed_at"
    ):
        aggregates.track_sessions(readings, target, checkpoint).awaitTermination()
    return aggregates.read_sessions(spark, target)


DEVICE_SESSIONS_SQL = """
WITH marked AS (
    SELECT device_id, event_timestamp,
           event_timestamp - INTERVAL 30 MINUTE > lag(event_timestamp) OVER (
               PARTITION BY device_id ORDER BY event_timestamp) AS resumes
    FROM readings),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS n
    FROM marked)
SELECT device_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS reading_count
FROM numbered GROUP BY device_id, n
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reading above three times its series' ten-reading rolling mean."""
    points = load(spark, data_dir, "readings").select(*SERIES_VALUE_COLUMNS)
    target, checkpoint = _create_job_paths(spark, "spike-alerts")
    for readings in replay(points, "event_timestamp"):
        alerts.alert_on_spikes(readings, target, checkpoint).awaitTermination()
    return read_table(spark, target, alerts.SPIKE_ALERT)


SPIKE_ALERTS_SQL = f"""
SELECT device_id, metric_name, event_timestamp, metric_value, rolling_avg
FROM {sql.detect_spikes("(SELECT * FROM readings WHERE isfinite(metric_value))")}
"""


def stream_zscore_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw event readings against this year's baselines and return the z-score outliers."""
    baseline_readings = load(spark, data_dir, "readings").filter(in_year(AS_OF.year))
    baselines = zscore_baselines(filter_scorable(baseline_readings))
    target, checkpoint = _create_job_paths(spark, "scored-events")
    for events in replay(
        load(spark, data_dir, "raw_events"), partition_date().cast("timestamp")
    ):
        alerts.score_events(events, baselines, target, checkpoint).awaitTermination()
    return read_table(spark, target, alerts.SCORED_READING)


SCORED_EVENTS_SQL = f"""
SELECT device_id, device_type, metric_name, event_timestamp, metric_value, mean_val, stddev_val,
       abs(metric_value - mean_val) / stddev_val AS z_score
FROM {sql.RAW_READINGS}
     JOIN {sql.compute_baselines(f"(SELECT * FROM {sql.SCORABLE_READINGS} WHERE year = '2026')")}
     USING (device_type, metric_name)
WHERE isfinite(metric_value) AND z_score > 2
"""


def stream_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job events and return one alert per load job failure, ignoring duplicate events."""
    target, checkpoint = _create_job_paths(spark, "job-alerts")
    for events in replay(load(spark, data_dir, "job_events"), "emitted_at"):
        alerts.alert_on_job_failures(
            events, LOAD_JOB, target, checkpoint
        ).awaitTermination()
    return read_table(spark, target, alerts.JOB_ALERT)


DISTINCT_JOB_ALERTS_SQL = f"SELECT DISTINCT * FROM ({JOB_FAILURE_ALERTS_SQL})"
