"""Streaming alerts on readings and job events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.numbers import is_finite
from gaugeline.operators.anomalies import (
    SERIES_VALUE_COLUMNS,
    detect_outliers,
    detect_spikes,
)
from gaugeline.operators.job_events import job_failure_alerts
from gaugeline.operators.refine import refine
from gaugeline.operators.series import SERIES_KEY
from gaugeline.plans.materialize import materialize_lookup
from gaugeline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from gaugeline.sources import tables
from gaugeline.streaming.sinks import (
    MICRO_BATCH_COLUMN,
    append_idempotent,
    to_files,
    to_handler,
)

JOB_ALERT = struct(
    event_id=LONG, job_name=STRING, state=STRING, started_on=STRING, message=STRING
)
_POINT = struct(
    device_id=STRING, metric_name=STRING, event_timestamp=TIMESTAMP, metric_value=DOUBLE
)
SPIKE_ALERT = struct(_POINT, rolling_avg=DOUBLE)
SCORED_READING = struct(
    device_id=STRING,
    device_type=STRING,
    metric_name=STRING,
    event_timestamp=TIMESTAMP,
    metric_value=DOUBLE,
    mean_val=DOUBLE,
    stddev_val=DOUBLE,
    z_score=DOUBLE,
)


def alert_on_spikes(
    readings: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = None,
    history: int = 10,
    factor: float = 3.0,
    buckets: int = 16,
) -> StreamingQuery:
    """Append a ``SPIKE_ALERT`` for each finite reading far above its series' rolling mean.

    State holds the last ``history`` values of each series, with no expiry, in ``buckets`` hash
    buckets. The bucket count must not change between runs. A micro-batch reads only the buckets
    that contain its series. Each series should arrive in event-time order; a late reading is
    compared with the stored values that precede it.
    """
    state_path = f"{checkpoint}/recent"
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(
        F.desc("event_timestamp"), F.desc("metric_value")
    )

    def get_latest_readings(df: DataFrame) -> DataFrame:
        # Spark applies this limit per input partition first, which avoids shuffling a full series.
        ranked = df.withColumn("age", F.row_number().over(newest_first))
        return ranked.filter(F.col("age") <= history).drop("age")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            MICRO_BATCH_COLUMN: F.lit(batch_id).cast("long"),
            "series": F.xxhash64(*SERIES_KEY),
            "bucket": tables.hash_bucket(SERIES_KEY, buckets),
        }
        new_readings, affected_partitions = tables.get_affected_partitions(
            batch_df.withColumns(metadata_columns), ["bucket"]
        )
        stored = tables.read_partitions(
            batch_df.sparkSession, state_path, new_readings.schema, affected_partitions
        )
        previous_state = stored.filter(F.col(MICRO_BATCH_COLUMN) < batch_id)
        active_series = materialize_lookup(new_readings.select("series").distinct())
        active_state = get_latest_readings(
            previous_state.join(active_series, "series", "left_semi")
        )

        alerts = detect_spikes(active_state.unionByName(new_readings), history, factor)
        new_alerts = alerts.filter(F.col(MICRO_BATCH_COLUMN) == batch_id)
        append_idempotent(new_alerts.select(*SPIKE_ALERT.names), target, batch_id)
        # Keep the previous values with the new ones so a retried micro-batch reads the same state.
        idle_state = previous_state.join(active_series, "series", "left_anti")
        updated_state = idle_state.unionByName(active_state).unionByName(
            get_latest_readings(new_readings)
        )
        tables.overwrite_partitions(updated_state, state_path, ["bucket"])

    finite_readings = readings.filter(is_finite("metric_value")).select(
        *SERIES_VALUE_COLUMNS
    )
    return to_handler(finite_readings, process_batch, checkpoint, every)


def score_events(
    raw: DataFrame,
    baselines: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = None,
    threshold: float = 2.0,
) -> StreamingQuery:
    """Score valid readings against a fixed baseline and append a ``SCORED_READING`` per outlier."""
    anomalies = detect_outliers(refine(raw), baselines, threshold).select(
        *SCORED_READING.names
    )
    return to_files(anomalies, target, "parquet", [], checkpoint, every)


def alert_on_job_failures(
    events: DataFrame,
    job_name: str,
    target: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a ``JOB_ALERT`` for each failed, timed-out or stopped run of a job.

    Redelivered events are deduplicated by ``event_id``. Only the ids of alerts are kept in state.
    """
    alerts = job_failure_alerts(events, job_name).dropDuplicates(["event_id"])
    return to_files(alerts, target, "parquet", [], checkpoint, every)
