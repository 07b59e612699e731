"""Streaming evaluation of alarm rules, including periods with missing data.

The job's clock is the maximum ``received_at`` seen so far. A period is evaluated once the clock
passes its end plus the allowed lateness, for every rule, even if the period has no samples.
Heartbeats advance the clock while the source is idle.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import MINUTE, from_micros, to_utc
from gaugeline.operators.alarms import (
    evaluate_periods,
    get_state_transitions,
    initialize_rule_state,
)
from gaugeline.operators.metrics import (
    preaggregate_samples,
    match_samples_to_monitors,
    compute_monitor_values,
)
from gaugeline.plans.materialize import materialize_lookup, materialize
from gaugeline.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, struct
from gaugeline.sources.storage import ensure_dir
from gaugeline.streaming.sinks import append_idempotent, to_handler
from gaugeline.streaming.state import StateTable

ALLOWED_LATENESS = 15 * MINUTE
STATE_CHANGE = struct(
    alarm=STRING, period_start=TIMESTAMP, new_state=STRING, notified=BOOLEAN
)

_PROGRESS = struct(alarm=STRING, next_period=TIMESTAMP, earlier_breaches=LONG)
_OPEN_SAMPLES = struct(
    alarm=STRING, statistic=STRING, period_start=TIMESTAMP, value=DOUBLE, weight=LONG
)


def send_heartbeat(
    spark: SparkSession, checkpoint: str, clock: datetime | None = None
) -> None:
    """Signal that all samples received before ``clock`` are available in the job's source."""
    heartbeat = spark.range(1, numPartitions=1).select(
        F.lit(to_utc(clock)).alias("received_at")
    )
    heartbeat.write.mode("append").parquet(f"{checkpoint}/heartbeats")


def watch_alarms(
    samples: DataFrame,
    rules: DataFrame,
    target: str,
    checkpoint: str,
    start: datetime,
    end: datetime | None = None,
    every: timedelta | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each alarm ``STATE_CHANGE`` exactly once, for the periods from ``start`` to ``end``.

    Samples must arrive in ``received_at`` order. Those received more than ``lateness`` after
    their event time are dropped, so the result does not depend on micro-batch boundaries.
    """
    spark = samples.sparkSession
    progress_table = StateTable(f"{checkpoint}/alarms", _PROGRESS)
    open_samples_table = StateTable(f"{checkpoint}/open_samples", _OPEN_SAMPLES)
    initial_progress = initialize_rule_state(rules, to_utc(start)).select(
        *_PROGRESS.names
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clock_micros = batch_df.agg(F.max(F.unix_micros("received_at"))).first()[0]
        watermark = (
            to_utc(start)
            if clock_micros is None
            else from_micros(clock_micros) - lateness
        )
        if end is not None:
            watermark = min(watermark, to_utc(end))

        on_time = batch_df.filter(F.col("received_at") - F.col("ts") <= lateness)
        buffered = open_samples_table.before(spark, batch_id)
        aggregated = preaggregate_samples(
            buffered.unionByName(match_samples_to_monitors(on_time, rules, "alarm")),
            "alarm",
        )

        progress = _merge_progress(
            initial_progress, progress_table.before(spark, batch_id)
        )
        states = materialize(
            evaluate_periods(
                rules.join(progress, "alarm"),
                compute_monitor_values(aggregated, "alarm"),
                watermark,
            )
        )
        append_idempotent(
            get_state_transitions(states).select(*STATE_CHANGE.names), target, batch_id
        )

        batch_progress = states.select("alarm", "period_end", "breaches").toDF(
            *_PROGRESS.names
        )
        progress = materialize_lookup(_merge_progress(progress, batch_progress))
        progress_table.save(progress, batch_id)
        is_open = F.col("period_start") >= F.col("next_period")
        open_samples_table.save(
            aggregated.join(progress, "alarm").filter(is_open), batch_id
        )

    heartbeat_path = ensure_dir(spark, f"{checkpoint}/heartbeats")
    heartbeats = spark.readStream.schema(struct(received_at=TIMESTAMP)).parquet(
        heartbeat_path
    )
    samples_with_heartbeats = samples.unionByName(heartbeats, allowMissingColumns=True)
    return to_handler(samples_with_heartbeats, process_batch, checkpoint, every)


def _merge_progress(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the progress row with the latest ``next_period`` for each alarm."""
    return (
        left.unionByName(right)
        .groupBy("alarm")
        .agg(
            F.max("next_period").alias("next_period"),
            F.max_by("earlier_breaches", "next_period").alias("earlier_breaches"),
        )
    )
