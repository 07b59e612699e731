"""Write sorted rows to deterministic, cluster-independent shard files and commit them safely.

Each task writes to a temporary file and renames it on completion, so retries are idempotent: they
overwrite a file with identical bytes. The files are listed in a manifest, a Parquet table that Spark
commits once all tasks have succeeded. Readers use the manifest and never see a partial write.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.workers import map_partitions
from gaugeline.sources.storage import arrow_store, exists, ensure_dir

MANIFEST_SCHEMA = "file string, n_bytes long, n_items long, sha256 string"

_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 1 << 15


def range_partition_and_sort(
    df: DataFrame, key: str, row_size: Column, range_bytes: int
) -> DataFrame:
    """Sort by the integer column ``key``, nulls first, into partitions of about ``range_bytes``.

    Spark's range partitioner samples differently on every run. This function samples boundaries by
    row hash, weighted by ``row_size``, so the same rows produce the same partitions regardless of
    input order or partitioning. The hash also orders rows that share a key and splits them across
    partitions. Beyond 32,768 partitions, their size grows instead, which bounds the sample
    collected to the driver.
    """
    row_hash = F.xxhash64(*df.columns)
    unsigned_key = F.col(key).cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    sort_key = F.concat(
        F.coalesce(F.lpad(F.hex(unsigned_key), 16, "0"), F.lit("-")), F.hex(row_hash)
    )
    priority = F.pmod(F.xxhash64(row_hash), F.lit(1 << 53)) / (1 << 53) / (row_size + 1)
    sampled_keys = (
        df.select(priority.alias("priority"), sort_key.alias("place"))
        .filter(F.col("priority") < _SAMPLES_PER_RANGE / range_bytes)
        .orderBy("priority", "place")
        .limit(_SAMPLES_PER_RANGE * _MAX_RANGES)
        .toArrow()["place"]
    )
    boundaries = (
        sampled_keys.unique().sort()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_pylist()
    )
    keyed = df.withColumn("_place", sort_key)
    partitioned = keyed.repartitionById(
        len(boundaries) + 1, _search_sorted(F.col("_place"), boundaries)
    )
    return partitioned.sortWithinPartitions(key, "_place").drop("_place")


def _search_sorted(sort_key: Column, boundaries: list[str]) -> Column:
    """Count the sorted boundaries less than or equal to ``sort_key``, using binary search."""
    boundary_array = F.split(F.lit(",".join([*boundaries, "~"])), ",")
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + stride - 1) <= sort_key, rank + stride
        ).otherwise(rank)

    return F.aggregate(strides, F.lit(0), advance)


def write_shards(
    df: DataFrame,
    folder: str,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[bytes, int]]],
    make_header: Callable[[str], bytes],
    suffix: str,
    file_bytes: int,
) -> DataFrame:
    """Encode each partition, write it to shard files in ``folder`` and return the manifest.

    ``encode`` yields ``(chunk, n_items)`` pairs. Each file starts with ``make_header(name)`` and
    rolls over after the chunk that brings it to ``file_bytes``. File names sort in row order.
    Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = df.sparkSession
    if exists(spark, f"{folder}/manifest/*.parquet"):
        raise FileExistsError(f"{folder} holds a finished write")
    filesystem, path = arrow_store(spark, ensure_dir(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode(batches)
        for file_index, first_chunk in zip(count(), chunks):
            name = (
                f"shard-{TaskContext.get().partitionId():07d}-{file_index:06d}{suffix}"
            )
            content = chain(
                [(make_header(name) + first_chunk[0], first_chunk[1])], chunks
            )
            yield pa.RecordBatch.from_pylist(
                [_commit_file(filesystem, path, name, content, file_bytes)]
            )

    map_partitions(df, write_partition, MANIFEST_SCHEMA).write.mode("append").parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def _commit_file(
    filesystem: fs.FileSystem,
    path: str,
    name: str,
    chunks: Iterable[tuple[bytes, int]],
    target_bytes: int,
) -> dict:
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.tmp"
    digest = hashlib.sha256()
    total_bytes = 0
    total_items = 0
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for chunk, n_items in chunks:
                stream.write(chunk)
                digest.update(chunk)
                total_bytes, total_items = (
                    total_bytes + len(chunk),
                    total_items + n_items,
                )
                if total_bytes >= target_bytes:
                    break
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "n_bytes": total_bytes,
        "n_items": total_items,
        "sha256": digest.hexdigest(),
    }


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed ``file``, with its ``n_bytes``, ``n_items`` and ``sha256``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_shards(
    manifest: DataFrame,
    folder: str,
    decode: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read each shard by passing its input stream and manifest entry to ``decode``."""
    filesystem, path = arrow_store(manifest.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                if stream.size() != entry["n_bytes"]:
                    raise ValueError(
                        f"{entry['file']} has another size than its manifest says"
                    )
                yield from decode(stream, entry)

    n_partitions = min(max(manifest.count(), 1), _MAX_RANGES)
    return map_partitions(
        manifest.repartitionByRange(n_partitions, "file"), read_partition, schema
    )
