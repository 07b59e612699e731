"""Incrementally maintained aggregate tables. Late rows update their window and are never dropped.

With a watermark, a single fast clock could make all other rows late. Without one, the state store
would grow without bound. The table therefore serves as the state: each micro-batch is aggregated
independently and merged into the affected partitions.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.numbers import is_finite
from gaugeline.functions.times import MINUTE, floor_time
from gaugeline.operators.devices import (
    INACTIVITY_GAP,
    compute_activity_spans,
    merge_sessions,
)
from gaugeline.operators.logs import log_metrics
from gaugeline.operators.metrics import (
    SERIES_PERIOD_KEY,
    compute_period_statistics,
    value_counts,
)
from gaugeline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from gaugeline.sources import tables
from gaugeline.streaming.sinks import MICRO_BATCH_COLUMN, to_handler

LOG_METRICS = struct(
    log_group=STRING,
    period_start=TIMESTAMP,
    entry_count=LONG,
    error_count=LONG,
    write_count=LONG,
)
DISTRICT_AVERAGES = struct(
    bucket_15m=TIMESTAMP,
    district=STRING,
    metric_name=STRING,
    samples=LONG,
    avg_value=DOUBLE,
    max_value=DOUBLE,
)
PERIOD_METRICS = struct(
    namespace=STRING,
    metric_name=STRING,
    dims=STRING,
    period_start=TIMESTAMP,
    sample_count=LONG,
    sum_value=DOUBLE,
    p99_value=DOUBLE,
)
_SESSIONS = struct(
    device_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, reading_count=LONG
)


def track_log_metrics(
    logs: DataFrame, target: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a ``LOG_METRICS`` table of entry, error and write counts by log group and minute."""
    count_columns = ["entry_count", "error_count", "write_count"]

    def sum_counts(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("date", "period_start", "log_group")
        return grouped.agg(*(F.sum(column).alias(column) for column in count_columns))

    process_batch = _make_merge_handler(
        log_metrics, sum_counts, target, date=F.to_date("period_start")
    )
    return to_handler(logs, process_batch, checkpoint, every)


def track_district_averages(
    readings: DataFrame, target: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain ``DISTRICT_AVERAGES`` of finite values per 15-minute window, district and metric."""
    group_keys = ["bucket_15m", "district", "metric_name"]
    aggregations = [
        F.sum("samples").alias("samples"),
        F.sum("total").alias("total"),
        (F.sum("total") / F.sum("samples")).alias("avg_value"),
        F.max("max_value").alias("max_value"),
    ]
    partial_aggregates_df = readings.filter(is_finite("metric_value")).select(
        floor_time("event_timestamp", 15 * MINUTE).alias("bucket_15m"),
        "district",
        "metric_name",
        F.lit(1).alias("samples"),
        F.col("metric_value").alias("total"),
        F.col("metric_value").alias("max_value"),
    )
    process_batch = _make_merge_handler(
        lambda batch_df: batch_df.groupBy(*group_keys).agg(*aggregations),
        lambda df: df.groupBy("date", *group_keys).agg(*aggregations),
        target,
        date=F.to_date("bucket_15m"),
    )
    return to_handler(partial_aggregates_df, process_batch, checkpoint, every)


def track_period_metrics(
    samples: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = None,
    period: timedelta = MINUTE,
    buckets: int = 1,
) -> StreamingQuery:
    """Maintain a ``PERIOD_METRICS`` table of the sum and exact p99 per series and period.

    An exact p99 needs all of a period's values, too many for one state store entry, so they are
    stored in a value counts table. Both tables are partitioned by hour and series hash bucket, and
    only affected partitions are recomputed. ``buckets`` must stay constant across runs.
    """
    value_counts_path = f"{checkpoint}/values"
    partition_exprs = {
        "hour": F.date_format("period_start", "yyyy-MM-dd'T'HH"),
        "bucket": tables.hash_bucket(SERIES_PERIOD_KEY[:-1], buckets),
    }

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*partition_exprs, *SERIES_PERIOD_KEY, "value").agg(
            F.sum("count").alias("count")
        )

    merge_value_counts = _make_merge_handler(
        lambda batch_df: value_counts(batch_df, period),
        sum_counts,
        value_counts_path,
        **partition_exprs,
    )
    column_renames = {"total": "sum_value", "quantile": "p99_value"}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        schema = value_counts(batch_df, period).schema
        affected_partitions = merge_value_counts(batch_df, batch_id)
        counts_df = tables.read_partitions(
            batch_df.sparkSession, value_counts_path, schema, affected_partitions
        )
        stats_df = compute_period_statistics(counts_df, 0.99).withColumnsRenamed(
            column_renames
        )
        tables.overwrite_partitions(
            stats_df.withColumns(partition_exprs), target, list(partition_exprs)
        )

    return to_handler(samples, process_batch, checkpoint, every)


def track_sessions(
    readings: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = None,
    silence: timedelta = INACTIVITY_GAP,
    buckets: int = 4,
) -> StreamingQuery:
    """Maintain a table of device activity sessions, which late readings can extend or merge.

    Stored sessions are split at midnight, so an always-active device does not keep rewriting old
    date partitions. Each date is subpartitioned by device hash bucket, and ``buckets`` must stay
    constant across runs.
    """
    process_batch = _make_merge_handler(
        lambda batch_df: compute_activity_spans(batch_df, silence),
        lambda spans_df: merge_sessions(
            spans_df, silence, ["device_id", "date", "bucket"]
        ),
        target,
        date=F.to_date("session_start"),
        bucket=tables.hash_bucket(["device_id"], buckets),
    )
    return to_handler(
        readings.select("device_id", "event_timestamp"),
        process_batch,
        checkpoint,
        every,
    )


def read_sessions(
    spark: SparkSession, target: str, silence: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Read ``track_sessions`` output, merged across midnight and including open sessions."""
    return merge_sessions(tables.read_table(spark, target, _SESSIONS), silence)


def _make_merge_handler(
    aggregate_fn: Callable[[DataFrame], DataFrame],
    combine_fn: Callable[[DataFrame], DataFrame],
    target: str,
    **partition_exprs: Column,
) -> Callable[[DataFrame, int], list[str]]:
    """Create a handler that merges a micro-batch's aggregates into the affected partitions.

    ``partition_exprs`` defines the partition columns. Each partition records the last batch ID
    merged into it, so a micro-batch replayed after a failure is not double-counted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> list[str]:
        batch_id_col = F.lit(batch_id).cast("long")

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            committed_partitions_df = (
                existing_df.filter(F.col(MICRO_BATCH_COLUMN) == batch_id)
                .select(*partition_exprs)
                .distinct()
            )
            unioned_df = existing_df.unionByName(
                updates_df.join(
                    committed_partitions_df, list(partition_exprs), "left_anti"
                )
            )
            return combine_fn(unioned_df).withColumn(MICRO_BATCH_COLUMN, batch_id_col)

        aggregated_df = aggregate_fn(batch_df).withColumns(
            {MICRO_BATCH_COLUMN: batch_id_col, **partition_exprs}
        )
        return tables.merge_partitions(
            aggregated_df, target, list(partition_exprs), merge
        )

    return process_batch
