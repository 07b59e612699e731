"""Distributed listing and reading for raw zones with millions of small files.

Spark's file sources index every file under their input directories in driver memory, even if a
filter selects only a few. Here the listing is a DataFrame, and each task opens the files named in
its rows. The ``file`` column is a path relative to the zone, URI-escaped as in Spark's
``_metadata``. File systems that PyArrow cannot access fall back to Spark's file sources.
"""

import math
import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources import storage
from gaugeline.sources.raw_zone import read_text_lines

# All other files use Spark's text source, which splits large files and supports every codec.
_SMALL_FILE_BYTES = 16 << 20
_PLAIN_OR_GZIP_PATTERN = r"(\.(json|jsonl|ndjson|txt|gz)|(^|/)[^./]*)$"

_HIDDEN_FILE_PATTERN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

_BATCH_FILES = 10_000
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20


def get_folder_stats(
    spark: SparkSession, zone_path: str, directories: Sequence[str]
) -> dict[str, list[int]]:
    """Return the modification time, file count and size in bytes of each given directory."""
    # HDFS computes content summaries server-side. Elsewhere Hadoop would list files on the driver.
    if (
        not directories
        or directories[0].startswith("hdfs:")
        or not (fs_and_root := _try_get_arrow_store(spark, zone_path))
    ):
        return {
            directory: storage.folder_state(spark, directory)
            for directory in directories
        }
    stats = {
        directory: [storage.get_modification_time(spark, directory), 0, 0]
        for directory in directories
    }
    files_df = _list_files_distributed(spark, zone_path, directories, *fs_and_root)
    for index, *totals in (
        files_df.groupBy("folder").agg(F.count("*"), F.sum("length")).collect()
    ):
        stats[directories[index]][1:] = totals
    return stats


def list_files(
    spark: SparkSession, zone_path: str, directories: Sequence[str]
) -> DataFrame:
    """List each ``file`` under ``directories`` with its ``length``, unless hidden or empty."""
    if fs_and_root := _try_get_arrow_store(spark, zone_path):
        return _list_files_distributed(
            spark, zone_path, directories, *fs_and_root
        ).drop("folder")
    depth = storage.qualify_path(spark, zone_path).count("/") + 1
    normalized_path = F.replace(
        F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/")
    )
    relative_path = F.regexp_replace(normalized_path, f"^([^/]*/){{{depth}}}", "")
    files_df = spark.read.load(
        list(directories), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(relative_path.alias("file"), "length")


def read_lines(files_df: DataFrame, zone_path: str) -> DataFrame:
    """Read every ``line`` of a batch from ``list_files`` without listing or opening other files."""
    spark = files_df.sparkSession
    file_system, root = _try_get_arrow_store(spark, zone_path) or (None, None)
    is_small_text_file = (F.col("length") <= _SMALL_FILE_BYTES) & F.col("file").rlike(
        _PLAIN_OR_GZIP_PATTERN
    )
    use_arrow = is_small_text_file.eqNullSafe(True) & F.lit(file_system is not None)
    arrow_bytes, fallback_files = files_df.agg(
        F.sum(F.when(use_arrow, F.col("length"))),
        F.collect_list(F.when(~use_arrow, F.col("file"))),
    ).first()

    # Nested so that it is pickled by value and executors do not need this package installed.
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            with file_system.open_input_stream(f"{root}/{unquote(file)}") as stream:
                content = b"".join(iter(lambda: stream.read(1 << 16), b""))
            lines += (
                content.removeprefix(b"\xef\xbb\xbf").removesuffix(b"\n").split(b"\n")
            )
            buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})
                lines, buffered_bytes = [], 0
        yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    zone_uri = storage.qualify_path(spark, zone_path)
    fallback_paths = [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", f"{zone_uri}/{unquote(file)}")
        for file in fallback_files
    ]
    if not arrow_bytes:
        return read_text_lines(spark, fallback_paths)
    num_tasks = max(
        math.ceil(arrow_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    repartitioned_df = (
        files_df.filter(use_arrow).select("file").repartition(num_tasks, "file")
    )
    lines_df = repartitioned_df.mapInArrow(read_files, "line binary").select(
        F.col("line").cast("string")
    )
    return (
        lines_df.union(read_text_lines(spark, fallback_paths))
        if fallback_paths
        else lines_df
    )


@contextmanager
def temporary_zone(spark: SparkSession) -> Iterator[str]:
    """Yield a ``temporary_folder`` that is cleaned up by executors, as it may hold many files."""
    with storage.temporary_folder(spark, "raw") as zone_path:
        file_system, root = storage.arrow_store(spark, zone_path)

        def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file in (
                file for batch in batches for file in batch["file"].to_pylist()
            ):
                # On a task retry, some files may already have been deleted.
                with suppress(FileNotFoundError):
                    file_system.delete_file(f"{root}/{unquote(file)}")
            return iter(())

        yield zone_path
        files_df = list_files(spark, zone_path, [zone_path])
        repartitioned_df = files_df.repartition(
            spark.sparkContext.defaultParallelism, "file"
        )
        repartitioned_df.mapInArrow(delete_files, "nothing int").write.save(
            format="noop", mode="overwrite"
        )


def _try_get_arrow_store(
    spark: SparkSession, zone_path: str
) -> tuple[fs.FileSystem, str] | None:
    """Return the zone's ``arrow_store``, or None if PyArrow cannot access the directory.

    PyArrow may not support the scheme or may lack credentials.
    """
    try:
        file_system, root = storage.arrow_store(spark, zone_path)
        return (
            (file_system, root)
            if file_system.get_file_info(root).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _list_files_distributed(
    spark: SparkSession,
    zone_path: str,
    directories: Sequence[str],
    file_system: fs.FileSystem,
    root: str,
) -> DataFrame:
    """List files on executors, with a ``folder`` column that indexes into ``directories``."""
    prefix_length = len(storage.qualify_path(spark, zone_path))
    paths = [
        root + storage.qualify_path(spark, directory)[prefix_length:]
        for directory in directories
    ]

    def list_visible_entries(directory: str) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each non-hidden direct child. Directories have size None."""
        if isinstance(file_system, fs.LocalFileSystem):
            # Unlike PyArrow, os.scandir yields entries lazily.
            with os.scandir(directory) as entries:
                for entry in entries:
                    with suppress(FileNotFoundError):
                        if not _HIDDEN_FILE_PATTERN.search(entry.name):
                            yield entry.path, (
                                None if entry.is_dir() else entry.stat().st_size
                            )
        else:
            for info in file_system.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            ):
                if not _HIDDEN_FILE_PATTERN.search(info.base_name):
                    yield info.path, info.size

    def walk(directory: str) -> Iterator[tuple[str, int]]:
        for path, length in list_visible_entries(directory):
            if length is None:
                yield from walk(path)
            elif length:
                relative_path = path[len(root) :].lstrip("/")
                yield _URI_ESCAPE_PATTERN.sub(
                    lambda match: quote(match[0]), relative_path
                ), length

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            for file_batch in batched(walk(paths[index]), _BATCH_FILES):
                columns = [[index] * len(file_batch), *zip(*file_batch)]
                yield pa.record_batch(columns, ["folder", "file", "length"])

    num_tasks = min(len(paths), 4 * spark.sparkContext.defaultParallelism) or 1
    indexes_df = spark.range(len(paths), numPartitions=num_tasks)
    return indexes_df.mapInArrow(
        list_directories, "folder long, file string, length long"
    )
