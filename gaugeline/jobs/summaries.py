"""Incrementally updated summary tables that let reports avoid scanning the full history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_finite, stable_round
from gaugeline.functions.times import DAY, HOUR, floor_datetime, to_utc
from gaugeline.operators.devices import (
    DEVICE_STATE_COLUMNS,
    INACTIVITY_GAP,
    merge_registry_entries,
    build_registry_entries,
)
from gaugeline.operators.reports import hour_bucket
from gaugeline.operators.volumes import build_daily_device_sketches
from gaugeline.schemas import (
    DEVICE_SKETCH,
    DOUBLE,
    LONG,
    READING,
    STRING,
    TIMESTAMP,
    struct,
)
from gaugeline.sources.tables import (
    hash_bucket,
    merge_partitions,
    read_table,
    upsert_rows,
)

_REGISTRY_SCHEMA = struct(
    device_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    **{name: READING[name].dataType for name in DEVICE_STATE_COLUMNS},
)
_ROLLUP_KEY_SCHEMA = struct(
    hour_bucket=TIMESTAMP, district=STRING, device_type=STRING, metric_name=STRING
)
_ROLLUP_SCHEMA = struct(
    _ROLLUP_KEY_SCHEMA,
    sample_count=LONG,
    total=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
)


def update_registry(readings: DataFrame, path: str, buckets: int = 8) -> None:
    """Merge a load into the registry of each device's latest state.

    Late readings never overwrite newer state, and reapplying a load is idempotent.
    ``buckets`` is the number of hash partitions and must not change for the table's lifetime.
    """

    def add_bucket(entries: DataFrame) -> DataFrame:
        return entries.withColumn("bucket", hash_bucket(["device_id"], buckets))

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return add_bucket(merge_registry_entries(existing.unionByName(incoming)))

    merge_partitions(
        add_bucket(build_registry_entries(readings)), path, ["bucket"], merge
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read each device's first and last seen times and latest type, district, status and location."""
    return read_table(spark, path, _REGISTRY_SCHEMA)


def stale_in_registry(
    spark: SparkSession,
    path: str,
    as_of: datetime | None = None,
    silence: timedelta = INACTIVITY_GAP,
) -> DataFrame:
    """List inactive devices and their last locations from the registry, longest inactive first."""
    registry = read_registry(spark, path)
    return registry.filter(F.col("last_seen") < to_utc(as_of) - silence).orderBy(
        "last_seen"
    )


def refresh_hourly_rollup(readings: DataFrame, path: str, load_id: str) -> None:
    """Merge a load's finite values into the hourly rollup by district, device type and metric.

    Each row tracks the load IDs it includes, so reapplying a load is idempotent, even after a
    partial failure. The rollup is small enough to partition by month.
    """
    keys = [*_ROLLUP_KEY_SCHEMA.names, "month"]
    partial_aggregates = (
        readings.filter(is_finite("metric_value"))
        .groupBy(hour_bucket(), "district", "device_type", "metric_name")
        .agg(
            F.count("*").alias("sample_count"),
            F.sum("metric_value").alias("total"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
        .withColumn("loads", F.array(F.lit(load_id)))
        .withColumn("month", F.date_format("hour_bucket", "yyyy-MM"))
    )

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        applied = existing.filter(F.array_contains("loads", load_id))
        pending = incoming.join(
            applied,
            [incoming[key].eqNullSafe(applied[key]) for key in keys],
            "left_anti",
        )
        return (
            existing.unionByName(pending)
            .groupBy(*keys)
            .agg(
                F.sum("sample_count").alias("sample_count"),
                F.sum("total").alias("total"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.flatten(F.collect_list("loads")).alias("loads"),
            )
        )

    merge_partitions(partial_aggregates, path, ["month"], merge)


def read_hourly_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly rollup with its count, mean, minimum and maximum values."""
    mean = (F.col("total") / F.col("sample_count")).alias("avg_value")
    rollup = read_table(spark, path, _ROLLUP_SCHEMA)
    return rollup.select(
        *_ROLLUP_KEY_SCHEMA.names, "sample_count", mean, "min_value", "max_value"
    )


def district_stats_from_rollup(
    spark: SparkSession,
    path: str,
    as_of: datetime | None = None,
    lookback: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute district statistics over finite values using only the hourly rollup.

    The start of the lookback window is rounded down to the hour.
    """
    start = floor_datetime(to_utc(as_of) - lookback, HOUR)
    return (
        read_table(spark, path, struct(_ROLLUP_SCHEMA, month=STRING))
        .filter((F.col("month") >= f"{start:%Y-%m}") & (F.col("hour_bucket") >= start))
        .groupBy("district", "device_type", "metric_name")
        .agg(
            stable_round(F.sum("total") / F.sum("sample_count"), 2).alias("avg_val"),
            stable_round(F.min("min_value"), 2).alias("min_val"),
            stable_round(F.max("max_value"), 2).alias("max_val"),
            F.sum("sample_count").alias("sample_count"),
        )
        .orderBy(F.asc_nulls_last("district"), F.desc("avg_val"))
    )


def store_device_sketches(readings: DataFrame, path: str) -> None:
    """Upsert the device sketch for each event date. ``readings`` must contain complete dates."""
    sketches = build_daily_device_sketches(readings).withColumn(
        "year", F.year("event_date")
    )
    upsert_rows(sketches, path, ["event_date"], ["year"])


def read_device_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sketches for use with ``active_devices`` and ``devices_between``."""
    return read_table(spark, path, DEVICE_SKETCH)
