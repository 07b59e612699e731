"""Stream record deduplication and per-shard redelivery, lag and load metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import HOUR, MILLISECOND, elapsed, floor_time
from gaugeline.operators.ingest import explode_records

RECORD_KEY = ["shard_id", "sequence_number"]


def deduplicate_deliveries(batches: DataFrame) -> DataFrame:
    """Keep the first delivery of each record that has a sequence number. Payloads are not parsed."""
    first_delivery = F.min(
        F.struct("delivered_at", "batch_id", "position", "partition_key", "data")
    )
    output_columns = ["batch_id", "delivered_at", "partition_key", "data"]
    return (
        explode_records(batches)
        .filter(F.col("sequence_number").isNotNull())
        .groupBy(*RECORD_KEY)
        .agg(first_delivery.alias("first"))
        .select(*RECORD_KEY, *(f"first.{column}" for column in output_columns))
    )


def shard_health(batches: DataFrame) -> DataFrame:
    """Return batch, record and redelivery counts, maximum lag and hottest key per shard and hour.

    Redeliveries are the hour's records with a sequence number minus its first deliveries, which
    avoids sorting each shard.
    """
    shard_hour_key = ["shard_id", "hour_bucket"]
    # Select nested fields explicitly to prune the payload, by far the largest column, from the scan.
    header_fields = ["partition_key", "sequence_number", "arrived_at"]
    headers = F.arrays_zip(
        *(F.col(f"records.kinesis.{field}").alias(field) for field in header_fields)
    )
    records = batches.select(
        "shard_id",
        "delivered_at",
        floor_time("delivered_at", HOUR).alias("hour_bucket"),
        F.posexplode_outer(headers).alias("position", "header"),
    ).select(*shard_hour_key, "delivered_at", "position", "header.*")

    partition_key = F.col("partition_key")
    rank = (-F.col("records")).alias("rank")
    hottest_key = F.min(
        F.when(partition_key.isNotNull(), F.struct(rank, partition_key))
    )
    shard_load = (
        records.groupBy(*shard_hour_key, "partition_key")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("batches"),
            F.count("position").alias("records"),
            F.count("sequence_number").alias("numbered"),
            F.max(elapsed("arrived_at", "delivered_at", MILLISECOND)).alias("lag"),
        )
        .groupBy(*shard_hour_key)
        .agg(
            F.sum("batches").alias("batch_count"),
            F.sum("records").alias("record_count"),
            F.sum("numbered").alias("redelivered"),
            F.max("lag").alias("max_lag_ms"),
            hottest_key["partition_key"].alias("top_key"),
            F.coalesce(-hottest_key["rank"], F.lit(0)).alias("top_key_records"),
        )
    )
    first_delivery_counts = (
        records.filter(F.col("sequence_number").isNotNull())
        .groupBy(*RECORD_KEY)
        .agg(F.min("hour_bucket").alias("hour_bucket"))
        .groupBy(*shard_hour_key)
        .agg(F.count("*").alias("firsts"))
    )
    redeliveries = F.col("redelivered") - F.coalesce("firsts", F.lit(0))
    return (
        shard_load.join(first_delivery_counts, shard_hour_key, "left")
        .withColumn("redelivered", redeliveries)
        .drop("firsts")
    )
