"""Run vectorized functions over text columns on the executors, in size-bounded batches."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import gaugeline
from gaugeline.sources.storage import create_unique_dir, qualify_path, write_bytes

# Intermediate arrays take tens of times as much memory as the text in a slice.
SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = SLICE_BYTES

# Per-process cache reused across tasks, and the keys accessed by the current task.
_worker_cache: dict[str, object] = {}
_accessed_keys: set[str] = set()


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_row_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return contiguous row slices of about ``target_bytes`` each. A text is never split."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def get_or_build_cached[T](key: str, factory: Callable[[str], T]) -> T:
    """Return ``factory(key)``, cached per worker process.

    The entry is evicted when another key is requested or a partition is mapped without using it.
    """
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory(key)
    _accessed_keys.add(key)
    return _worker_cache[key]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors."""
    _configure_arrow_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_with_cleanup(func, batches), schema)


def _run_with_cleanup(
    func: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``func``, then evict unused cache entries and release unused Arrow memory.

    Workers are reused, and would otherwise retain the peak memory of every task they ran.
    """
    _accessed_keys.clear()
    yield from func(batches)
    for unused_key in _worker_cache.keys() - _accessed_keys:
        del _worker_cache[unused_key]
        gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def with_text_columns(
    df: DataFrame,
    text_col: Column,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Add the fields ``func`` returns for each text as columns, replacing any of the same name.

    Only the text is serialized to Python, so the other columns may be of any type.
    """
    _configure_arrow_batches(df.sparkSession)

    @F.arrow_udf(schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_row_slices(texts)]
        )

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    result = text_udf.asNondeterministic()(text_col)
    temp_name = f"result_{uuid.uuid4().hex}"
    fields = {
        field: F.col(temp_name)[field] for field in text_udf.returnType.fieldNames()
    }
    return df.withColumn(temp_name, result).withColumns(fields).drop(temp_name)


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship the library to the executors.

    Batches are kept small because several copies of each are held in memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Zip and ship the library to the executors, unless it was loaded from an archive they have."""
    package_dir = Path(gaugeline.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(
        spark, f"{create_unique_dir(spark, 'code')}/gaugeline-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
