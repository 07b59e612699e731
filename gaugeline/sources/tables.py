"""Read and write partitioned Parquet tables, including the processed table.

Writers replace whole partitions using Spark's dynamic partition overwrite. Files are committed only
after every task has succeeded, so a lost executor leaves the table unchanged, and a job may read
the partitions that it overwrites. Concurrent writes to a table are not supported.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugeline.functions.literals import literal
from gaugeline.functions.partitions import DATE_PARTITION_COLUMNS, row_partition_path
from gaugeline.plans.materialize import materialize_with_metrics
from gaugeline.schemas import PROCESSED_TABLE
from gaugeline.sources.storage import exists, glob_paths


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(F.lit(False))


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a config or metadata DataFrame from literals, so the optimizer knows it is small."""
    structs = [F.struct(*map(literal, row)).cast(schema) for row in rows]
    return spark.tvf.inline(F.array(*structs)) if rows else empty_table(spark, schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, max_bytes: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that picks up new files in a directory regardless of their age.

    Each micro-batch reads up to ``max_bytes``, but always at least one file. Remaining files are
    deferred to later micro-batches.
    """
    # By default Spark ignores files a week older than the newest, which would skip restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def has_commit_log(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a streaming sink commit log, which readers use to find files."""
    return exists(spark, f"{path}/_spark_metadata")


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    file_format: str = "parquet",
    prefix: str = "part",
) -> None:
    """Write Snappy Parquet or uncompressed text files whose names begin with ``prefix``.

    ``overwrite`` mode replaces only the partitions present in ``df``.
    """
    if has_commit_log(df.sparkSession, path):
        raise ValueError(
            f"{path} belongs to a streaming job; readers would not see this write"
        )
    options = {
        "partitionOverwriteMode": "dynamic",
        "compression": "snappy" if file_format == "parquet" else "none",
        "mapreduce.output.basename": prefix,
        # Use a unique staging directory so the commit does not pick up a crashed job's files.
        "mapreduce.job.application.attempt.id": uuid.uuid4().int % (1 << 31),
    }
    df.write.options(**options).save(path, file_format, mode, list(partition_by))


def filter_unwritten_rows(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str, prefix: str
) -> DataFrame:
    """Return the rows of ``df`` that an interrupted append with this file prefix did not write.

    Only files with that prefix in the partitions of ``df`` are looked up and read.
    """
    spark = df.sparkSession
    df, partitions = get_affected_partitions(df, partition_by)
    patterns = (f"{path}/{partition}/{prefix}-*" for partition in partitions)
    files = [file for pattern in patterns for file in glob_paths(spark, pattern)]
    if not files:
        return df
    reader = spark.read.schema(df.schema).options(basePath=path, lineSep="\n")
    return df.exceptAll(reader.load(files, file_format).select(*df.columns))


def rebalance_partitions(
    df: DataFrame, partition_by: Sequence[str] = tuple(DATE_PARTITION_COLUMNS)
) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions."""
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    write_partitions(
        rebalance_partitions(df, partition_by), path, partition_by, "overwrite"
    )


def hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Hash the key columns to a bucket number. ``buckets`` must stay constant for a table."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def get_affected_partitions(
    changes_df: DataFrame, partition_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``changes_df`` materialized, and its date or numeric partition directory names."""
    partition_paths = F.collect_set(row_partition_path(partition_by))
    changes_df, metrics = materialize_with_metrics(changes_df, folders=partition_paths)
    return changes_df, sorted(metrics["folders"])


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given partitions without listing the others. Missing ones are treated as empty."""
    existing_paths = [
        f"{path}/{folder}" for folder in folders if exists(spark, f"{path}/{folder}")
    ]
    if not existing_paths:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*existing_paths).select(*schema.names)


def merge_partitions(
    changes_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[str]:
    """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

    Return the directory names of those partitions.
    """
    changes_df, partitions = get_affected_partitions(changes_df, partition_by)
    existing_df = read_partitions(
        changes_df.sparkSession, path, changes_df.schema, partitions
    )
    overwrite_partitions(merge_fn(existing_df, changes_df), path, partition_by)
    return partitions


def upsert_rows(
    changes_df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]
) -> None:
    """Upsert rows by key using null-safe equality. The operation is idempotent."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [existing_df[key].eqNullSafe(updates_df[key]) for key in keys]
        return existing_df.join(updates_df, join_condition, "left_anti").unionByName(
            updates_df
        )

    merge_partitions(changes_df, path, partition_by, merge)


def scan_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed readings. Filters on ``year``, ``month`` and ``day`` prune partitions."""
    return read_table(spark, path, PROCESSED_TABLE)


def write_processed(readings: DataFrame, path: str, mode: str = "append") -> None:
    """Write readings partitioned by event date. Empty input produces no data files."""
    write_partitions(rebalance_partitions(readings), path, DATE_PARTITION_COLUMNS, mode)
