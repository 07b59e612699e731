"""Aggregation of readings with output clustered for writing to a date-partitioned table."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.slicing import TIME, estimate_task_count
from gaugeline.session import get_max_group_rows

_NUM_BUCKETS = 256


def aggregate_by_date(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Run ``groupBy(*keys).agg(*agg_exprs)``, clustering each event date into a few partitions.

    ``keys`` must include the device and timestamp. Such keys are nearly unique, so partial
    aggregation is wasted, and clustering by date afterwards requires a second full shuffle.
    Instead, row counts per date are used to build equal-sized partitions, so one shuffle both
    groups and clusters. Only a hot (device, timestamp) key still requires aggregating first.
    """
    spark = df.sparkSession
    epoch_day = F.coalesce(F.unix_date(F.to_date(TIME)), F.lit(0))
    event_hash = F.xxhash64("device_id", TIME)
    bucket_skew = F.max("count") - F.sum("count") / _NUM_BUCKETS
    date_stats = (
        df.groupBy(epoch_day.alias("_day"), F.pmod(event_hash, F.lit(_NUM_BUCKETS)))
        .count()
        .groupBy("_day")
        .agg(
            F.sum("count").alias("_rows"),
            (bucket_skew > get_max_group_rows(spark)).alias("has_flood"),
        )
        .toArrow()
        .sort_by("_day")
    )
    if not date_stats.num_rows or any(date_stats["has_flood"].to_pylist()):
        aggregated = df.groupBy(*keys).agg(*agg_exprs)
        return (
            aggregated.withColumn("_day", epoch_day)
            .hint("rebalance", "_day")
            .drop("_day")
        )

    *row_offsets, total_rows = accumulate(date_stats["_rows"].to_pylist(), initial=0)
    date_offsets = date_stats.drop_columns("has_flood").append_column(
        "_before", pa.array(row_offsets)
    )
    num_partitions = estimate_task_count(spark, total_rows)
    position = F.coalesce(
        F.col("_before") + F.pmod(event_hash, F.col("_rows")), F.lit(0)
    )
    return (
        df.withColumn("_day", epoch_day)
        .join(F.broadcast(spark.createDataFrame(date_offsets)), "_day", "left")
        .select(
            *df.columns,
            F.floor(position * num_partitions / total_rows).cast("int").alias("_task")
        )
        .repartitionById(num_partitions, "_task")
        .groupBy(*keys, "_task")
        .agg(*agg_exprs)
        .drop("_task")
    )
