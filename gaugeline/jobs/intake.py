"""Batch ingestion: respond to incoming requests and write delivered records to the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.partitions import DATE_PARTITION_COLUMNS, date_partition_values
from gaugeline.functions.payloads import get_json_string, remove_line_breaks
from gaugeline.functions.times import format_iso
from gaugeline.operators import ingest
from gaugeline.plans.materialize import materialize
from gaugeline.sources.raw_zone import to_partitioned_lines, write_raw
from gaugeline.sources.tables import rebalance_partitions, write_partitions


def ingest_requests(requests: DataFrame, records_path: str) -> DataFrame:
    """Publish accepted requests as stream records and return a response for every request.

    Each response has a status and message, plus the partition key, event time and payload if
    accepted. Responses depend only on the requests, so they are computed lazily and not persisted.
    """
    validated_df = ingest.default_event_time(ingest.validate_requests(requests))
    is_accepted = F.col("status_code") == ingest.ACCEPTED
    payload_time = get_json_string("document", "timestamp")
    event_time = F.when(F.col("stamped"), format_iso("received_at")).otherwise(
        payload_time
    )
    ingest.encode_records(ingest.filter_accepted(validated_df)).write.mode(
        "append"
    ).parquet(records_path)
    return validated_df.select(
        "request_id",
        "status_code",
        "message",
        F.col("device_id").alias("partition_key"),
        F.when(is_accepted, event_time).alias("event_time"),
        F.when(is_accepted, F.col("body")).alias("payload"),
    )


def land_batches(batches: DataFrame, raw_path: str, rejects_path: str) -> DataFrame:
    """Append valid records to the raw zone, quarantine invalid ones and return per-batch counts."""
    is_invalid = F.col("error").isNotNull()
    decoded_df = ingest.stamp_processed_at(ingest.decode_records(batches)).drop(
        "document"
    )
    write_raw(to_raw_lines(decoded_df, "delivered_at"), raw_path)

    # Materialize only the per-record results, without the payloads of valid records.
    results_df = materialize(
        decoded_df.drop("body").withColumn("data", F.when(is_invalid, F.col("data")))
    )
    rejected_df = (
        results_df.filter(is_invalid)
        .drop("stamped")
        .withColumns(date_partition_values("delivered_at"))
    )
    write_partitions(
        rebalance_partitions(rejected_df),
        rejects_path,
        DATE_PARTITION_COLUMNS,
        "append",
    )
    return ingest.count_landed_records(results_df)


def to_raw_lines(payloads_df: DataFrame, arrival_time_col: str) -> DataFrame:
    """Convert each non-null ``body`` to a single raw zone line, partitioned by arrival date."""
    non_null_df = payloads_df.filter(F.col("body").isNotNull())
    return to_partitioned_lines(
        non_null_df, remove_line_breaks(F.col("body")), arrival_time_col
    )
