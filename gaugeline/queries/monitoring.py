"""Operational metrics, log filters, alarms and job events."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import alarms, job_events, logs, metrics, service_metrics
from gaugeline.queries import fragments as sql
from gaugeline.queries.intake import REQUEST_INGESTION_SQL
from gaugeline.queries.settings import (
    ALARMS_START_TIME,
    AS_OF,
    LOAD_JOB,
    PROCESSOR_LOG_GROUP,
    PRODUCTION,
)
from gaugeline.sources.snapshot import load

_ALARM_STATES_SQL = sql.alarm_states()
_JOB_STATES_SQL = f"""(
    SELECT event_id, emitted_at, doc ->> '$.detail.jobName' AS job_name,
           doc ->> '$.detail.jobRunId' AS run_id, doc ->> '$.detail.state' AS state,
           doc ->> '$.detail.startedOn' AS started_on
    FROM (SELECT *, {sql.parse_json_object("payload")} AS doc FROM job_events)
    WHERE (doc ->> 'source') = 'aws.glue' AND (doc ->> 'detail-type') = 'Glue Job State Change')"""


def _period_statistic_sql(statistic: str) -> str:
    return f"""
SELECT namespace, metric_name, dims, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
       count(*) AS sample_count, {statistic} AS value
FROM {sql.LABELLED_SAMPLES} GROUP BY ALL
"""


def period_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each operational metric series per five-minute period."""
    return metrics.period_sum(load(spark, data_dir, "metric_samples"))


PERIOD_SUM_SQL = _period_statistic_sql("sum(value)")


def period_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p99 of each operational metric series per five-minute period."""
    return metrics.period_percentile(load(spark, data_dir, "metric_samples"))


PERIOD_PERCENTILE_SQL = _period_statistic_sql("quantile_cont(value, 0.99)")


def approx_period_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and p99 of each operational metric series per hour."""
    return metrics.approx_period_percentiles(load(spark, data_dir, "metric_samples"))


def ops_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for every series on the operations dashboards."""
    samples = load(spark, data_dir, "metric_samples")
    return metrics.dashboard_lines(samples, load(spark, data_dir, "chart_series"))


OPS_DASHBOARD_SQL = f"""
SELECT series_id, dashboard, chart, period_start, sample_count, value
FROM chart_series JOIN {sql.compute_monitor_values("chart_series", "series_id")} USING (series_id)
"""


def intake_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the production dashboard's ingestion series from API requests and stream batches."""
    source_dfs = load(spark, data_dir, "api_requests"), load(
        spark, data_dir, "stream_batches"
    )
    samples = service_metrics.intake_samples(*source_dfs, PRODUCTION)
    series = metrics.dashboard_lines(samples, load(spark, data_dir, "chart_series"))
    return series.drop("sample_count")


INTAKE_DASHBOARD_SQL = f"""
WITH answers AS (
    SELECT received_at AS ts, 1.0 AS Count, (status_code = 400)::DOUBLE AS "4XXError",
           (status_code = 500)::DOUBLE AS "5XXError", Count AS Invocations, "5XXError" AS Errors
    FROM api_requests JOIN ({REQUEST_INGESTION_SQL}) USING (request_id)),
deliveries AS (
    SELECT b.delivered_at AS ts, 1.0 AS Invocations,
           (count(position) > count(doc))::DOUBLE AS Errors,
           date_sub('millisecond', max(arrived_at), b.delivered_at) AS age
    FROM stream_batches b LEFT JOIN {sql.RECORD_DOCUMENTS} USING (batch_id) GROUP BY batch_id, ts),
samples(namespace, dimensions, metric_name, ts, value) AS (
    SELECT 'AWS/ApiGateway', MAP {{'ApiName': 'api-prod'}}, name, ts, value
    FROM (UNPIVOT answers ON Count, "4XXError", "5XXError")
    UNION ALL SELECT 'AWS/Lambda', MAP {{'FunctionName': 'ingestion-prod'}}, name, ts, value
    FROM (UNPIVOT answers ON Invocations, Errors)
    UNION ALL SELECT 'AWS/Lambda', MAP {{'FunctionName': 'processor-prod'}}, name, ts, value
    FROM (UNPIVOT deliveries ON Invocations, Errors)
    UNION ALL SELECT 'AWS/Kinesis', MAP {{'StreamName': 'stream-prod'}},
                     'GetRecords.IteratorAgeMilliseconds', ts, age FROM deliveries)
SELECT series_id, dashboard, chart, period_start, value
FROM chart_series
     JOIN {sql.compute_monitor_values("chart_series", "series_id", "samples")} USING (series_id)
"""


def log_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error entries per log group and minute."""
    return logs.log_error_counts(load(spark, data_dir, "function_logs"))


LOG_ERROR_COUNTS_SQL = """
SELECT log_group, date_trunc('minute', ts) AS period_start,
       count(*) FILTER (message LIKE '%ERROR%') AS value
FROM function_logs GROUP BY ALL
"""


def log_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processor's "records written" log entries per minute."""
    return logs.log_write_counts(
        load(spark, data_dir, "function_logs"), PROCESSOR_LOG_GROUP
    )


LOG_WRITE_COUNTS_SQL = f"""
SELECT date_trunc('minute', ts) AS period_start,
       count(*) FILTER (message LIKE '%records written%') AS value
FROM function_logs WHERE log_group = '{PROCESSOR_LOG_GROUP}' GROUP BY ALL
"""


def log_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each log group's error entries by message template."""
    return logs.error_templates(load(spark, data_dir, "function_logs"))


def _load_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "metric_samples"), load(spark, data_dir, "alarm_rules")


def _compute_alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarms.alarm_states(
        *_load_samples_and_rules(spark, data_dir), ALARMS_START_TIME, AS_OF
    )


def _alarm_history_sql(rule_filter: str) -> str:
    return f"SELECT alarm, period_start, value, state FROM {_ALARM_STATES_SQL} WHERE {rule_filter}"


def threshold_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state history of the error threshold alarms."""
    return alarms.evaluate_threshold_alarms(
        *_load_samples_and_rules(spark, data_dir), ALARMS_START_TIME, AS_OF
    )


THRESHOLD_ALARM_SQL = _alarm_history_sql(
    "statistic = 'Sum' AND comparison = 'GreaterThanThreshold'"
)


def lag_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state history of the consumer lag alarms."""
    return alarms.evaluate_lag_alarms(
        *_load_samples_and_rules(spark, data_dir), ALARMS_START_TIME, AS_OF
    )


LAG_ALARM_SQL = _alarm_history_sql("statistic = 'p99'")


def stall_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state history of the stall alarms, which trigger on missing data."""
    return alarms.evaluate_stall_alarms(
        *_load_samples_and_rules(spark, data_dir), ALARMS_START_TIME, AS_OF
    )


STALL_ALARM_SQL = _alarm_history_sql(
    "statistic = 'Sum' AND comparison = 'LessThanThreshold'"
)


def alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications sent on transition to ALARM and on recovery, for all rules."""
    return alarms.alarm_notifications(_compute_alarm_states(spark, data_dir))


ALARM_NOTIFICATIONS_SQL = f"""
SELECT alarm, period_start, old_state, state AS new_state
FROM {_ALARM_STATES_SQL} WHERE state <> old_state AND (state = 'ALARM' OR notify_ok)
"""


def alarm_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm's current state and the time it entered that state."""
    return alarms.alarm_status(_compute_alarm_states(spark, data_dir))


_STATE_RUNS_SQL = f"""(
    SELECT alarm, state, min(period_start) AS first_start, max(period_start) AS last_start,
           max(period_start + to_seconds(period_seconds)) AS last_end, min(age) = 1 AS is_current
    FROM (SELECT *, row_number() OVER (PARTITION BY alarm ORDER BY period_start DESC) AS age,
                 row_number() OVER (PARTITION BY alarm, state ORDER BY period_start DESC) AS nth
          FROM {_ALARM_STATES_SQL})
    GROUP BY alarm, state, age - nth)"""

ALARM_STATUS_SQL = f"""
SELECT alarm, state, last_start AS period_start, first_start AS since FROM {_STATE_RUNS_SQL} WHERE is_current
"""


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous ALARM interval with the number of errors logged during it."""
    return alarms.alarm_incidents(
        _compute_alarm_states(spark, data_dir), load(spark, data_dir, "function_logs")
    )


ALARM_INCIDENTS_SQL = f"""
SELECT alarm, first_start AS started_at, last_end AS ended_at, is_current AS ongoing,
       (SELECT count(*) FROM function_logs
        WHERE message LIKE '%ERROR%' AND ts >= first_start AND ts < last_end) AS error_entries
FROM {_STATE_RUNS_SQL} WHERE state = 'ALARM'
"""


def job_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each failed, timed-out or stopped run of the load job."""
    return job_events.job_failure_alerts(load(spark, data_dir, "job_events"), LOAD_JOB)


JOB_FAILURE_ALERTS_SQL = f"""
SELECT event_id, job_name, state, started_on,
       concat('ALERT: Glue job ', job_name, ' entered state ', state,
              ' (started: ', started_on, ')') AS message
FROM {_JOB_STATES_SQL} WHERE job_name = '{LOAD_JOB}' AND state IN ('FAILED', 'TIMEOUT', 'STOPPED')
"""


def job_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch job run with its final state and duration."""
    return job_events.job_run_history(load(spark, data_dir, "job_events"))


JOB_RUN_HISTORY_SQL = f"""
SELECT job_name, run_id, min(emitted_at) FILTER (state = 'RUNNING') AS started_at,
       max(emitted_at) FILTER (is_final) AS ended_at,
       last(state ORDER BY emitted_at, event_id) FILTER (is_final) AS final_state,
       date_sub('second', started_at, ended_at) AS duration_secs
FROM (SELECT *, state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'ERROR', 'TIMEOUT') AS is_final
      FROM {_JOB_STATES_SQL})
WHERE job_name IS NOT NULL AND run_id IS NOT NULL GROUP BY job_name, run_id
"""
