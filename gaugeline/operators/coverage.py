"""Data completeness checks that detect hours with no readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.partitions import at_or_after
from gaugeline.functions.times import (
    DAY,
    HOUR,
    floor_time,
    floor_datetime,
    time_sequence,
    to_utc,
)
from gaugeline.operators.reports import volume_aggregates


def missing_hours(
    readings: DataFrame,
    as_of: datetime | None = None,
    days: int = 7,
    aligned: bool = False,
) -> DataFrame:
    """Count readings per hour over the last ``days``, marking empty hours as ``MISSING``.

    By default the hours run from midnight to today's midnight while the readings are counted
    from exactly ``days`` ago, so the leading hours are always missing. With ``aligned``, both
    cover the complete hours up to ``as_of``.
    """
    as_of = to_utc(as_of)
    if aligned:
        first_hour = cutoff = floor_datetime(as_of, HOUR) - days * DAY
        last_hour = floor_datetime(as_of, HOUR) - HOUR
    else:
        last_hour = floor_datetime(as_of, DAY)
        first_hour = last_hour - days * DAY
        cutoff = as_of - days * DAY
    counts = (
        readings.filter(
            at_or_after(cutoff) & (F.col("event_timestamp") < last_hour + HOUR)
        )
        .groupBy(floor_time("event_timestamp", HOUR).alias("hour"))
        .agg(F.count("*").alias("record_count"))
    )
    return _fill_missing_hours(counts, [], first_hour, last_hour).orderBy(
        F.desc("expected_hour")
    )


def district_coverage(
    readings: DataFrame, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Count readings and devices per complete hour of the last ``days``, for every known district.

    This exposes district outages that other districts' readings mask in the town-wide check.
    """
    last_hour = floor_datetime(to_utc(as_of), HOUR) - HOUR
    first_hour = last_hour + HOUR - days * DAY
    hour = floor_time("event_timestamp", HOUR)
    in_range = hour.between(first_hour, last_hour)
    # Out-of-range readings collapse into one null-hour row per district, so it still appears in the output.
    counts = (
        readings.filter(F.col("district").isNotNull())
        .withColumn("device_id", F.when(in_range, F.col("device_id")))
        .groupBy("district", F.when(in_range, hour).alias("hour"))
        .agg(*volume_aggregates())
    )
    return _fill_missing_hours(counts, ["district"], first_hour, last_hour)


def _fill_missing_hours(
    counts: DataFrame, keys: Sequence[str], first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Zero-fill missing hours for each key. Each key's map holds at most one entry per hour in the range."""
    measures = [column for column in counts.columns if column not in (*keys, "hour")]
    map_entry = F.when(F.col("hour").isNotNull(), F.struct("hour", F.struct(*measures)))
    hour_counts = F.col("by_hour")[F.col("expected_hour")]
    return (
        counts.groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_hour"))
        .withColumn(
            "expected_hour", F.explode(time_sequence(first_hour, last_hour, HOUR))
        )
        .withColumns(
            {name: F.coalesce(hour_counts[name], F.lit(0)) for name in measures}
        )
        .withColumn(
            "status", F.when(F.col("record_count") > 0, "OK").otherwise("MISSING")
        )
        .drop("by_hour")
    )
