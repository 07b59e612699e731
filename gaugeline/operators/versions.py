"""Deduplication, upserts and reconciliation of readings.

Each operation is an aggregation that combines heavily duplicated rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.partitions import date_partition_values
from gaugeline.operators.refine import refine
from gaugeline.operators.reports import event_date
from gaugeline.plans.dates import aggregate_by_date
from gaugeline.plans.materialize import materialize_lookup, materialize_with_metrics
from gaugeline.schemas import PROCESSED_TABLE, READING

READING_KEY = ["device_id", "metric_name", "event_timestamp"]


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``processed_at``, keeping the earliest row.

    ``copies`` holds the number of occurrences. The result is clustered by date, so it can be
    written without another shuffle.
    """
    dedup_key = [column for column in PROCESSED_TABLE.names if column != "processed_at"]
    agg_exprs = [
        F.min("processed_at").alias("processed_at"),
        F.count("*").alias("copies"),
    ]
    return aggregate_by_date(readings, dedup_key, *agg_exprs).select(
        *PROCESSED_TABLE.names, "copies"
    )


def resolve_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version per device, metric and timestamp, with its upsert ``action``.

    Versions are ranked by ``processed_at``; ties prefer the incoming row, then the maximum value.
    The result is clustered by date, so it can be written without another shuffle.
    """
    rank_cols = ["processed_at", "is_incoming", "metric_value"]
    payload_cols = [
        column for column in READING.names if column not in READING_KEY + rank_cols
    ]
    action = F.when(F.col("is_new"), "inserted").when(F.col("is_incoming"), "updated")
    agg_exprs = [
        F.max(F.struct(*rank_cols, *payload_cols)).alias("winner"),
        F.min("is_incoming").alias("is_new"),
    ]
    return (
        # This is a sort-based aggregation, which is fastest with the timestamp as the leading key.
        aggregate_by_date(
            _union_stored_and_incoming(stored, incoming), READING_KEY[::-1], *agg_exprs
        )
        .select(*READING_KEY, "winner.*", "is_new")
        .withColumns(date_partition_values("event_timestamp"))
        .select(*PROCESSED_TABLE.names, action.otherwise("kept").alias("action"))
    )


def event_table(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per device and event time, with a column for each of ``metrics``.

    Duplicates resolve to the latest ``processed_at``, then the maximum value. ``other_metrics``
    counts the event's metrics that are not in ``metrics``.
    """
    event_key = ["event_timestamp", "device_id"]
    metric_name = F.col("metric_name")
    latest_value = F.max(F.struct("processed_at", "metric_value"))[
        "metric_value"
    ].alias("value")
    pivot_cols = [
        F.max(F.when(metric_name == metric, F.col("value"))).alias(metric)
        for metric in metrics
    ]
    # The first aggregation is sort-based, which is fastest with the timestamp as the leading key.
    latest_readings = readings.groupBy(*event_key, metric_name).agg(latest_value)
    other_metric_count = F.count_if(~metric_name.isin(*metrics)).alias("other_metrics")
    return latest_readings.groupBy(*reversed(event_key)).agg(
        *pivot_cols, other_metric_count
    )


def reconcile(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile valid raw readings with the processed table, counting keys by date and outcome.

    Each key is counted once and matches if both sides have the same set of values. Comparing the
    minimum and maximum on each side resolves a key in one shuffle, unless the ranges are equal and
    could contain intermediate values. Only those keys are then compared value by value.
    """
    combined = _union_stored_and_incoming(readings, refine(raw))

    def value_range(side_filter: Column) -> Column:
        value = F.when(side_filter, F.col("metric_value"))
        return F.struct(F.min(value).alias("low"), F.max(value).alias("high"))

    is_raw = F.col("is_incoming")
    outcome = F.col("outcome")
    range_outcome = (
        F.when(F.col("kept.low").isNull(), "only_raw")
        .when(F.col("sent.low").isNull(), "only_processed")
        .when(F.col("sent") != F.col("kept"), "differing")
        .when(F.col("sent.low") == F.col("sent.high"), "matching")
    )
    unresolved_key = F.when(outcome.isNull(), F.struct(*READING_KEY)).alias("open_key")
    outcome_counts, observed = materialize_with_metrics(
        combined.groupBy(*READING_KEY)
        .agg(value_range(is_raw).alias("sent"), value_range(~is_raw).alias("kept"))
        .withColumn("outcome", range_outcome)
        .groupBy(event_date(), "outcome", unresolved_key)
        .count(),
        open_keys=F.count("open_key"),
    )
    if observed["open_keys"]:
        unresolved_keys = materialize_lookup(
            outcome_counts.filter(outcome.isNull()).select("open_key.*")
        )
        resolved_counts = _compare_values(combined.join(unresolved_keys, READING_KEY))
        outcome_counts = outcome_counts.drop("open_key").unionByName(resolved_counts)

    outcomes = ["only_raw", "only_processed", "matching", "differing"]
    agg_exprs = [
        F.sum(F.when(outcome == name, F.col("count")).otherwise(0)) for name in outcomes
    ]
    return (
        outcome_counts.groupBy("event_date")
        .agg(*agg_exprs)
        .toDF("event_date", *outcomes)
    )


def _compare_values(df: DataFrame) -> DataFrame:
    """Count matching and differing keys per date. A key matches if every value is on both sides."""
    return (
        df.groupBy(*READING_KEY, "metric_value")
        .agg((F.min("is_incoming") < F.max("is_incoming")).alias("on_both_sides"))
        .groupBy(*READING_KEY)
        .agg(
            F.when(F.every("on_both_sides"), "matching")
            .otherwise("differing")
            .alias("outcome")
        )
        .groupBy(event_date(), "outcome")
        .count()
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    def tag_source(readings: DataFrame, is_incoming: bool) -> DataFrame:
        return readings.select(
            *PROCESSED_TABLE.names, F.lit(is_incoming).alias("is_incoming")
        )

    return tag_source(stored, False).unionByName(tag_source(incoming, True))
