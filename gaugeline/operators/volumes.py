"""Daily summaries of fleet size, latency and load, from sketches or pre-aggregated counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import SKETCH_ACCURACY
from gaugeline.operators.reports import event_date, latency_seconds
from gaugeline.plans.materialize import materialize_lookup, materialize

# 2**14 registers: at most 16 KiB per day, with a standard error below 1%.
_HLL_BITS = 14


def build_daily_device_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HyperLogLog sketch of device IDs per event date."""
    # Hash the IDs first because the sketch ignores empty strings.
    device_sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _HLL_BITS)
    return readings.groupBy(event_date()).agg(
        F.count("*").alias("record_count"), device_sketch.alias("devices")
    )


def devices_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Estimate the number of distinct ``devices`` in an inclusive date range."""
    return sketches.filter(F.col("event_date").between(first, last)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices")
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active devices using only the sketches."""
    is_same_day = F.col("days_after") == 0
    return (
        sketches.withColumn("days_after", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("event_date", "days_after").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("record_count"))).alias("record_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("devices"))).alias(
                "devices_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_week"),
        )
        .filter(F.col("record_count").isNotNull())
    )


def latency_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate median, p95 and p99 processing latency per event date and device type."""
    percentiles = (50, 95, 99)
    estimates = F.approx_percentile(
        latency_seconds(),
        [percentile / 100 for percentile in percentiles],
        SKETCH_ACCURACY,
    )
    return (
        readings.filter(F.col("processed_at").isNotNull())
        .groupBy(event_date(), "device_type")
        .agg(F.count("*").alias("sample_count"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{p}_secs": F.col("estimates")[index]
                for index, p in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def heavy_hitter_devices(readings: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find devices that sent at least ``min_percent`` percent of a day's readings.

    Partial aggregation per device is as cheap as a sketch here, so ``approx_count`` is exact
    despite its name.
    """
    device_counts = materialize(
        readings.groupBy(event_date(), "device_id").agg(
            F.count("*").alias("approx_count")
        )
    )
    daily_totals = device_counts.groupBy("event_date").agg(
        F.sum("approx_count").alias("day_count")
    )
    return device_counts.join(materialize_lookup(daily_totals), "event_date").filter(
        F.col("approx_count") * 100 >= F.col("day_count") * min_percent
    )
