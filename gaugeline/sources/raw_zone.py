"""The raw zone: unmodified JSON lines, partitioned by arrival date as ``year=/month=/day=``.

Writes do not shuffle. A batch spans only a few arrival dates, so each task already produces
large files.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    date_partition_values,
    date_partition_path,
    row_partition_path,
)
from gaugeline.functions.payloads import unpack
from gaugeline.schemas import DATE_PARTITION, RAW_EVENT, STRING, TIMESTAMP, struct
from gaugeline.sources.storage import arrow_store, glob_paths
from gaugeline.sources.tables import (
    empty_table,
    create_file_stream_reader,
    write_partitions,
)

_LINE_SCHEMA = struct(line=STRING)
PARTITIONED_LINE_SCHEMA = struct(_LINE_SCHEMA, DATE_PARTITION)


def to_partitioned_lines(
    df: DataFrame, text: Column | str, arrived_at: Column | str
) -> DataFrame:
    """Project to the raw zone schema: a text ``line`` and its arrival date partition columns."""
    return (
        df.withColumns(date_partition_values(arrived_at))
        .select(text, *DATE_PARTITION_COLUMNS)
        .toDF(*PARTITIONED_LINE_SCHEMA.names)
    )


def write_raw(lines_df: DataFrame, path: str) -> None:
    """Append the output of ``to_partitioned_lines`` to the zone, with many lines per file."""
    write_partitions(lines_df, path, DATE_PARTITION_COLUMNS, "append", "text")


def write_raw_events(events_df: DataFrame, path: str) -> None:
    """Append raw table rows to the zone as JSON, as in a bulk import."""
    write_partitions(events_df, path, DATE_PARTITION_COLUMNS, "append", "json")


def restore_files(lines_df: DataFrame, path: str) -> None:
    """Rebuild the original files from archived lines, one per ``file_id`` and arrival date.

    Each file is written atomically, and restoring it again overwrites it.
    """
    file_system, root = arrow_store(lines_df.sparkSession, path)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Creating a file locks its directory, so each task uses its own staging directory.
        staging_dir = f"{root}/.{uuid.uuid4().hex}"
        created_dirs = set()
        file_system.create_dir(staging_dir)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (partition_dir, file_id), file_rows in groupby(
            rows, lambda row: (row["folder"], row["file_id"])
        ):
            if partition_dir not in created_dirs:
                file_system.create_dir(f"{root}/{partition_dir}")
                created_dirs.add(partition_dir)
            with file_system.open_output_stream(
                f"{staging_dir}/.draft", buffer_size=1 << 16
            ) as stream:
                stream.writelines(f"{row['line']}\n".encode() for row in file_rows)
            file_system.move(
                f"{staging_dir}/.draft", f"{root}/{partition_dir}/{file_id}.json"
            )
        file_system.delete_dir(staging_dir)
        return iter(())

    partition_path = row_partition_path(DATE_PARTITION_COLUMNS).alias("folder")
    file_lines_df = lines_df.select(partition_path, "file_id", "line_no", "line")
    sorted_df = file_lines_df.repartition("file_id").sortWithinPartitions(
        "file_id", "folder", "line_no"
    )
    sorted_df.mapInArrow(write_files, "nothing int").write.save(
        format="noop", mode="overwrite"
    )


def scan_raw_lines(
    spark: SparkSession, path: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read each ``line`` and its arrival date, for dates from ``first`` to ``last`` inclusive.

    Each row includes its ``file_id``, the file's modification time (``landed_at``) and a unique
    ``line_no``. Partitions are discovered from storage, so they need not be registered, and files
    outside the date range are never listed.
    """
    return scan_partition_dirs(
        spark, path, list_partition_dirs(spark, path, first, last)
    )


def scan_partition_dirs(
    spark: SparkSession, path: str, partition_dirs: Sequence[str]
) -> DataFrame:
    """Read directories from ``list_partition_dirs``, with the same schema as ``scan_raw_lines``."""
    if partition_dirs:
        reader = spark.read.schema(PARTITIONED_LINE_SCHEMA).option("basePath", path)
        metadata = F.col("_metadata")
        lines_df = reader.text(list(partition_dirs), lineSep="\n").withColumns(
            {
                "file_id": metadata["file_path"],
                "landed_at": metadata["file_modification_time"],
            }
        )
    else:
        lines_df = empty_table(
            spark, struct(PARTITIONED_LINE_SCHEMA, file_id=STRING, landed_at=TIMESTAMP)
        )
    return lines_df.withColumn("line_no", F.monotonically_increasing_id())


def list_partition_dirs(
    spark: SparkSession, path: str, first: date, last: date
) -> list[str]:
    """List the zone's partition directories for dates from ``first`` to ``last`` inclusive."""
    return [
        directory
        for directory in glob_paths(spark, f"{path}/year=*/month=*/day=*")
        if date_partition_path(first)
        <= directory[directory.rindex("year=") :]
        <= date_partition_path(last)
    ]


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` as JSON and replace it with the fields of the raw event schema.

    Blank lines are skipped, and any other line that is not a single JSON object yields null in
    every field. Spark's JSON source would instead explode arrays and accept trailing text.
    """
    return unpack(lines_df.filter(F.col("line").rlike(r"\S")), "line", RAW_EVENT)


def scan_raw_table(
    spark: SparkSession, path: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read events and their arrival dates, for dates from ``first`` to ``last`` inclusive."""
    return parse_lines(
        scan_raw_lines(spark, path, first, last).select(*PARTITIONED_LINE_SCHEMA.names)
    )


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read every ``line`` of the files under ``paths``."""
    return spark.read.schema(_LINE_SCHEMA).text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    )


def scan_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read and parse the events in all files under ``path``."""
    return parse_lines(read_text_lines(spark, [path]))


def stream_raw_json(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream new files like ``scan_raw_json``, with a soft cap of ``max_bytes`` per micro-batch."""
    reader = create_file_stream_reader(spark, _LINE_SCHEMA, max_bytes)
    return parse_lines(reader.text(path, lineSep="\n", recursiveFileLookup=True))
