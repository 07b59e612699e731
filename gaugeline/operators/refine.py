"""Transform raw events into quality-checked readings. Only the final count shuffles."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.evaluation import with_pushdown_barrier
from gaugeline.functions.partitions import DATE_PARTITION_COLUMNS, date_partition_values
from gaugeline.functions.times import parse_iso
from gaugeline.schemas import PROCESSED_TABLE


def flatten_location(raw: DataFrame) -> DataFrame:
    """Flatten ``location`` into ``latitude``, ``longitude`` and ``district``."""
    fields = {"latitude": "lat", "longitude": "lon", "district": "district"}
    location_columns = {
        column: F.col("location")[field] for column, field in fields.items()
    }
    return raw.withColumns(location_columns).drop("location")


def parse_timestamps(events: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``event_timestamp``, and ``processed_at`` in place.

    Unparseable values become null.
    """
    return (
        events.withColumn(
            "event_timestamp", with_pushdown_barrier(parse_iso(F.col("timestamp")))
        )
        .withColumn("processed_at", parse_iso(F.col("processed_at")))
        .drop("timestamp")
    )


def add_date_partitions(events: DataFrame) -> DataFrame:
    """Set ``year``, ``month`` and ``day`` from the event time, even for late-arriving events."""
    return events.withColumns(date_partition_values("event_timestamp"))


def explode_metrics(events: DataFrame) -> DataFrame:
    """Explode ``metrics`` into one row per entry, dropping events without metrics."""
    entries = F.explode("metrics").alias("metric_name", "metric_value")
    return events.select("*", entries).drop("metrics")


def quality_checks() -> dict[str, Column]:
    """Return the data quality predicates, keyed by field name. Empty ids and NaN values pass."""
    return {
        "device_id": F.col("device_id").isNotNull(),
        "timestamp": F.col("event_timestamp").isNotNull(),
        "metric_value": F.col("metric_value").isNotNull(),
        "latitude": F.col("latitude").between(-90, 90),
        "longitude": F.col("longitude").between(-180, 180),
    }


def is_valid() -> Column:
    """Return whether a reading passes every quality check."""
    return reduce(and_, quality_checks().values())


def filter_valid(readings: DataFrame) -> DataFrame:
    """Keep the readings that pass every quality check."""
    return readings.filter(is_valid())


def prepare_events(raw: DataFrame) -> DataFrame:
    """Flatten location, parse timestamps and add partitions once per event, before exploding."""
    return add_date_partitions(parse_timestamps(flatten_location(raw)))


def refine(raw: DataFrame) -> DataFrame:
    """Convert raw events to valid readings in the processed table schema, keeping duplicates."""
    return filter_valid(explode_metrics(prepare_events(raw))).select(
        *PROCESSED_TABLE.names
    )


def explode_metrics_outer(events: DataFrame) -> DataFrame:
    """Like ``explode_metrics``, but an event without metrics keeps a row with a null ``entry``."""
    entries = F.posexplode_outer("metrics").alias(
        "entry", "metric_name", "metric_value"
    )
    return events.select("*", entries).drop("metrics")


def quality_aggregates() -> list[Column]:
    """Return aggregates that count events read, dropped readings and valid readings.

    Apply these to the output of ``explode_metrics_outer``.
    """
    return [
        F.count_if(F.coalesce("entry", F.lit(0)) == 0).alias("records_read"),
        (F.count("entry") - F.count_if(is_valid())).alias("rows_dropped"),
        F.count_if(is_valid()).alias("rows_valid"),
    ]


def quality_counts(raw: DataFrame) -> DataFrame:
    """Count the rows a load of ``raw`` would read, drop and keep, in a single pass."""
    return explode_metrics_outer(prepare_events(raw)).agg(*quality_aggregates())


def get_rejected_readings(raw: DataFrame) -> DataFrame:
    """Return the readings a load would reject, with their arrival date and first failed check.

    Events without metrics are also included, with the reason ``no_metrics``.
    """
    events = parse_timestamps(
        flatten_location(raw).withColumn("event_time", F.col("timestamp"))
    )
    failures = [
        F.when(~check.eqNullSafe(True), name)
        for name, check in quality_checks().items()
    ]
    reason = F.coalesce(F.when(F.col("entry").isNull(), "no_metrics"), *failures)
    return (
        explode_metrics_outer(events)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            *DATE_PARTITION_COLUMNS,
            "device_id",
            "event_time",
            "metric_name",
            "metric_value",
            "reason"
        )
    )
