"""Shared scratch space and file system operations that the DataFrame API does not provide."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A session on one machine that names none gets a temporary folder for as long as the process
    lives. On a cluster that would lose data, so there the setting is required.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gaugeline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory at ``path`` if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def create_unique_dir(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named directory under the shared directory."""
    return ensure_dir(spark, f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a directory from ``create_unique_dir`` and delete it when the context exits."""
    path = create_unique_dir(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob, without recursing into them."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def folder_state(spark: SparkSession, path: str) -> list[int]:
    """Return a directory's modification time, file count and size in bytes.

    Outside HDFS, Hadoop has to list the directory to compute these.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return [
        get_modification_time(spark, path),
        summary.getFileCount(),
        summary.getLength(),
    ]


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON metadata file."""
    parent_dir, _, file_name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, json.dumps(content).encode())
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not write {path}")


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_note``, or return None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file to any file system that Spark can access."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, as the catalog requires."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_store(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and path, so that tasks can open files directly."""
    scheme, _, remainder = qualify_path(spark, path).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{remainder}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
