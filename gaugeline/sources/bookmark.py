"""Track which raw zone files have been ingested, using a table rather than in-memory state."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    DATE_PARTITION_PATTERN,
)
from gaugeline.schemas import STRING, struct
from gaugeline.sources import storage, tables
from gaugeline.sources.zone_files import list_files

# Files from one compaction start with this prefix and 32 hex digits, and share a bookmark entry.
COMPACTED = "compacted"

_ENTRY_SCHEMA = struct(file=STRING, arrival=STRING)


def list_zone_dirs(
    spark: SparkSession,
    path: str,
    partition_columns: Sequence[str] = DATE_PARTITION_COLUMNS,
) -> list[str]:
    """List directories covering all of a zone's files, using date partitions where possible."""
    partition_dirs = (
        storage.glob_paths(spark, f"{path}/{partition_columns[0]}=*")
        if partition_columns
        else []
    )
    if not partition_dirs or len(partition_dirs) != storage.count_glob_matches(
        spark, f"{path}/[^_.]*"
    ):
        return storage.glob_paths(spark, path)
    return [
        leaf_dir
        for subdir in partition_dirs
        for leaf_dir in list_zone_dirs(spark, subdir, partition_columns[1:])
    ]


@dataclass(frozen=True)
class Bookmark:
    """Files ingested from ``zone``, stored under ``checkpoint`` and partitioned by arrival date."""

    spark: SparkSession
    zone: str
    checkpoint: str

    def unseen(self, directories: Sequence[str]) -> DataFrame:
        """Return the ``file`` and ``length`` of files in ``directories`` not yet bookmarked."""
        files_df = list_files(self.spark, self.zone, directories)
        files_df, partitions = tables.get_affected_partitions(
            _with_arrival_date(files_df), ["arrival"]
        )
        ingested_df = tables.read_partitions(
            self.spark, f"{self.checkpoint}/files", _ENTRY_SCHEMA, partitions
        )
        # Force a sort-merge join: file names compress so well that Spark would broadcast millions.
        entries_df = ingested_df.select(F.col("file").alias("entry")).hint("merge")
        return files_df.join(
            entries_df, _file_key() == F.col("entry"), "left_anti"
        ).drop("arrival")

    def note(self, files_df: DataFrame) -> None:
        """Mark each ``file`` as ingested. Duplicate entries are harmless."""
        keys_df = files_df.select(_file_key().alias("file"))
        entries_df = tables.rebalance_partitions(
            _with_arrival_date(keys_df), ["arrival"]
        )
        tables.write_partitions(
            entries_df, f"{self.checkpoint}/files", ["arrival"], "append"
        )


def _file_key() -> Column:
    """Return the bookmark key for the ``file`` column."""
    return F.regexp_replace("file", f"({COMPACTED}-[0-9a-f]{{32}})-[^/]*$", "$1")


def _with_arrival_date(files_df: DataFrame) -> DataFrame:
    date_parts = (
        F.regexp_extract("file", DATE_PARTITION_PATTERN, group) for group in (1, 2, 3)
    )
    return files_df.withColumn("arrival", F.concat_ws("-", *date_parts))
