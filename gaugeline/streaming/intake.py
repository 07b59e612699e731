"""Streaming ingestion of requests or stream records into the raw zone, then the readings table.

There is no watermark. A late event is partitioned by arrival date in the raw zone and by event
date in the readings table.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.numbers import integer_divide
from gaugeline.functions.partitions import DATE_PARTITION_COLUMNS
from gaugeline.jobs.intake import to_raw_lines
from gaugeline.operators import ingest
from gaugeline.operators.deliveries import deduplicate_deliveries
from gaugeline.operators.refine import refine
from gaugeline.plans.ordering import with_row_index
from gaugeline.schemas import INT, LONG, STRING, TIMESTAMP, struct
from gaugeline.sources.storage import read_metadata, temporary_folder, write_note
from gaugeline.sources.tables import read_table
from gaugeline.streaming.key_index import KeyIndex
from gaugeline.streaming.sinks import (
    append_idempotent,
    make_batch_appender,
    to_handler,
    to_table,
)

LANDED_BATCH = struct(
    batch_id=LONG, shard_id=STRING, round_no=INT, records_written=LONG
)
FIRST_DELIVERY = struct(
    shard_id=STRING,
    sequence_number=STRING,
    batch_id=LONG,
    delivered_at=TIMESTAMP,
    partition_key=STRING,
    data=STRING,
)


def land_records(
    batches: DataFrame, raw_path: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Decode and timestamp delivered batches, and stream the valid records to the raw zone."""
    timestamped = ingest.stamp_processed_at(ingest.decode_records(batches))
    lines = to_raw_lines(timestamped, "delivered_at")
    return to_table(lines, raw_path, "text", DATE_PARTITION_COLUMNS, checkpoint, every)


def drain_records(
    batches: DataFrame,
    raw_path: str,
    log_path: str,
    checkpoint: str,
    max_batches: int,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a backlog of deliveries, oldest first, in chunks of at most ``max_batches``.

    The limit sets the chunk size and does not cap the total. Each chunk's raw lines, and its
    ``LANDED_BATCH`` rows in the table at ``log_path``, are written before the next chunk starts,
    so a restart resumes after the last completed chunk.
    """
    spark = batches.sparkSession
    append_batch = make_batch_appender(
        spark, raw_path, "text", DATE_PARTITION_COLUMNS, checkpoint
    )

    def write_chunk(chunk: DataFrame, batch_id: int, chunk_id: int) -> None:
        records = ingest.decode_records(chunk)
        append_batch(
            to_raw_lines(ingest.stamp_processed_at(records), "delivered_at"),
            batch_id,
            chunk_id,
        )
        log_entries = records.groupBy("batch_id", "shard_id").agg(
            F.count("body").alias("records_written"), F.lit(chunk_id).alias("round_no")
        )
        append_idempotent(log_entries, log_path, batch_id, ["round_no"])

    def process_batch(backlog: DataFrame, batch_id: int) -> None:
        first_chunk_id = (
            read_metadata(spark, f"{checkpoint}/portions/next-after-{batch_id - 1}")
            or 1
        )
        indexed, backlog_size = with_row_index(backlog, ["delivered_at", "batch_id"])
        chunk_ids = range(
            first_chunk_id, first_chunk_id + math.ceil(backlog_size / max_batches)
        )
        with temporary_folder(spark, "backlog") as staging_dir:
            chunks = indexed.withColumn(
                "portion",
                first_chunk_id + integer_divide(F.col("position"), max_batches),
            )
            chunks.write.mode("append").partitionBy("portion").parquet(staging_dir)
            for chunk_id in chunk_ids:
                if (
                    read_metadata(
                        spark,
                        done_marker_path := f"{checkpoint}/portions/done-{chunk_id}",
                    )
                    is None
                ):
                    chunk = read_table(
                        spark, f"{staging_dir}/portion={chunk_id}", backlog.schema
                    )
                    write_chunk(chunk, batch_id, chunk_id)
                    write_note(spark, done_marker_path, batch_id)
        if (
            read_metadata(
                spark, next_id_path := f"{checkpoint}/portions/next-after-{batch_id}"
            )
            is None
        ):
            write_note(spark, next_id_path, chunk_ids.stop)

    return to_handler(batches, process_batch, checkpoint, every)


def land_requests(
    requests: DataFrame, raw_path: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Validate a stream of requests and write accepted bodies to the raw zone without a broker."""
    accepted = ingest.default_event_time(
        ingest.filter_accepted(ingest.validate_requests(requests))
    )
    lines = to_raw_lines(
        ingest.stamp_processed_at(accepted, "received_at"), "received_at"
    )
    return to_table(lines, raw_path, "text", DATE_PARTITION_COLUMNS, checkpoint, every)


def load_readings(
    raw: DataFrame, target: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Refine a stream of raw events and append the readings, partitioned by event date.

    For a long-lived or compacted raw zone, schedule ``run_incremental_etl`` instead.
    """
    return to_table(
        refine(raw), target, "parquet", DATE_PARTITION_COLUMNS, checkpoint, every
    )


def drop_redeliveries(
    batches: DataFrame, target: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each record's first delivery to a table, dropping duplicates however late they arrive.

    Seen keys are stored in an index. A micro-batch reads and rewrites only the index ranges that
    its keys fall into.
    """
    index = KeyIndex(f"{checkpoint}/index")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            index.admit(deduplicate_deliveries(batch_df), batch_id), target, batch_id
        )

    return to_handler(batches, process_batch, checkpoint, every)
