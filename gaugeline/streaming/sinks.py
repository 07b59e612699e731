"""Sinks and helpers for starting streaming queries.

Every job takes a ``checkpoint`` directory, which holds all of its state, and ``every``, the
trigger interval. Without ``every``, a job processes the available data and stops, which suits
scheduled runs.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.functions.times import MILLISECOND
from gaugeline.sources.storage import glob_paths, read_metadata, write_note
from gaugeline.sources.tables import (
    filter_unwritten_rows,
    rebalance_partitions,
    write_partitions,
)

MICRO_BATCH_COLUMN = "micro_batch"


def to_files(
    stream: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Append a stream to files exactly once, using Spark's file sink.

    Readers rely on Spark's commit log in the output directory, so batch jobs must not write there.
    """
    writer = stream.writeStream.format(file_format).option("path", path)
    return _start_query(writer.partitionBy(list(partition_by)), checkpoint, every)


def to_table(
    stream: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Append a stream to plain files exactly once.

    There is no commit log, so other engines can read the files and batch jobs can maintain them
    between runs.
    """
    append_batch = make_batch_appender(
        stream.sparkSession, path, file_format, partition_by, checkpoint
    )
    return to_handler(stream, append_batch, checkpoint, every)


def make_batch_appender(
    spark: SparkSession,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    checkpoint: str,
) -> Callable[..., None]:
    """Return a function that idempotently appends a micro-batch, or one numbered part of it.

    File names include the micro-batch id, so a retry after a failure appends only the rows that
    the first attempt did not write.
    """
    metadata_path = f"{checkpoint}/job.json"
    if (job_id := read_metadata(spark, metadata_path)) is None:
        write_note(spark, metadata_path, job_id := uuid.uuid4().hex[:12])
    # Spark writes a micro-batch's offsets before running it, so only these batches can be retries.
    offset_files = glob_paths(spark, f"{checkpoint}/progress/offsets/[0-9]*")
    started_batch_ids = {int(file.rsplit("/", 1)[1]) for file in offset_files}

    def append_batch(df: DataFrame, batch_id: int, part: int = 0) -> None:
        prefix = f"stream-{job_id}-{batch_id}-{part}"
        if batch_id in started_batch_ids:
            df = filter_unwritten_rows(df, path, partition_by, file_format, prefix)
        # Text lines in a micro-batch span few dates, so they produce large files without a shuffle.
        if file_format != "text":
            df = rebalance_partitions(df, partition_by)
        write_partitions(df, path, partition_by, "append", file_format, prefix)

    return append_batch


def to_handler(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which must be idempotent to allow retries."""
    return _start_query(stream.writeStream.foreachBatch(handler), checkpoint, every)


def append_idempotent(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append from a ``foreachBatch`` handler. A retried batch overwrites its own partitions."""
    with_batch_id = df.withColumn(MICRO_BATCH_COLUMN, F.lit(batch_id))
    write_partitions(
        with_batch_id, path, [*partition_by, MICRO_BATCH_COLUMN], "overwrite"
    )


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every // MILLISECOND} milliseconds")
    return writer.option("checkpointLocation", f"{checkpoint}/progress").start()
