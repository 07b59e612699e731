"""Build alerts and run history from batch job state change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.payloads import unpack
from gaugeline.functions.times import elapsed
from gaugeline.schemas import STRING, struct

# AWS Glue event envelope values and job states, and the alert message template.
EVENT_SOURCE = "aws.glue"
EVENT_TYPE = "Glue Job State Change"
RUNNING = "RUNNING"
ALERT_STATES = ["FAILED", "TIMEOUT", "STOPPED"]
FINAL_STATES = ["SUCCEEDED", "FAILED", "STOPPED", "ERROR", "TIMEOUT"]
ALERT_FORMAT = "ALERT: Glue job %s entered state %s (started: %s)"

_ENVELOPE_SCHEMA = struct(
    **{"source": STRING, "detail-type": STRING},
    detail=struct(jobName=STRING, jobRunId=STRING, state=STRING, startedOn=STRING),
)


def parse_job_states(events: DataFrame) -> DataFrame:
    """Parse job state changes, skipping other event types and malformed payloads."""
    column_mapping = {
        "jobName": "job_name",
        "jobRunId": "run_id",
        "startedOn": "started_on",
    }
    return (
        unpack(events, "payload", _ENVELOPE_SCHEMA)
        .filter(
            (F.col("source") == EVENT_SOURCE) & (F.col("detail-type") == EVENT_TYPE)
        )
        .select("event_id", "emitted_at", "detail.*")
        .withColumnsRenamed(column_mapping)
    )


def job_failure_alerts(events: DataFrame, job_name: str) -> DataFrame:
    """Return one alert per failure, timeout or stop event for the job, without deduplicating."""
    started_on = F.coalesce("started_on", F.lit(""))
    message = F.format_string(ALERT_FORMAT, "job_name", "state", started_on)
    return (
        parse_job_states(events)
        .filter((F.col("job_name") == job_name) & F.col("state").isin(ALERT_STATES))
        .select("event_id", "job_name", "state", "started_on", message.alias("message"))
    )


def job_run_history(events: DataFrame) -> DataFrame:
    """Return each run's start time, final state and duration.

    Duplicate and out-of-order events do not affect the result.
    """
    state = F.col("state")
    final_event = F.max(
        F.when(state.isin(FINAL_STATES), F.struct("emitted_at", "event_id", "state"))
    )
    return (
        parse_job_states(events)
        .dropna(subset=["job_name", "run_id"])
        .groupBy("job_name", "run_id")
        .agg(
            F.min(F.when(state == RUNNING, F.col("emitted_at"))).alias("started_at"),
            final_event["emitted_at"].alias("ended_at"),
            final_event["state"].alias("final_state"),
        )
        .withColumn("duration_secs", elapsed("started_at", "ended_at"))
    )
