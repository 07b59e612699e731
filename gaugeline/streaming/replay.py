"""Replay an archived table through an incremental job, to rebuild its output or test it.

Rows are delivered unchanged, in a few incremental loads that follow their original order.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.sources.storage import temporary_folder
from gaugeline.sources.tables import create_file_stream_reader

# Approximate boundaries are enough: the loads only need to be roughly equal in size.
_QUANTILE_ACCURACY = 100


def split_loads(
    df: DataFrame, time_col: Column | str, num_loads: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_loads`` loads by ``time_col``, nulls first and ties in one load."""
    return [
        df.filter(condition)
        for condition in _build_load_filters(df, time_col, num_loads)
    ]


def replay(
    df: DataFrame, time_col: Column | str, loads: int = 2
) -> Iterator[DataFrame]:
    """Yield ``df`` as a sequence of streams, each containing one more load than the last.

    Run the job on each stream with the same checkpoint, and let it catch up before the next one.
    """
    spark = df.sparkSession
    load_id = F.coalesce(
        *(
            F.when(condition, n)
            for n, condition in enumerate(_build_load_filters(df, time_col, loads))
        )
    )
    with temporary_folder(spark, "inbox") as staging_dir:
        df.withColumn("load", load_id).write.mode("append").partitionBy("load").parquet(
            staging_dir
        )
        for last_load_id in range(loads):
            delivered_ids = ",".join(map(str, range(last_load_id + 1)))
            reader = create_file_stream_reader(spark, df.schema)
            yield reader.parquet(
                f"{staging_dir}/load={{{delivered_ids}}}", recursiveFileLookup=True
            )


def _build_load_filters(
    df: DataFrame, time_col: Column | str, num_loads: int
) -> list[Column]:
    """Return one filter condition per load."""
    if num_loads == 1:
        return [F.lit(True)]
    fractions = [index / num_loads for index in range(1, num_loads)]
    quantiles = F.approx_percentile(
        F.unix_micros(time_col), fractions, _QUANTILE_ACCURACY
    )
    boundary_micros = df.agg(quantiles).first()[0] or [0] * len(fractions)
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in boundary_micros]

    timestamp = F.col(time_col) if isinstance(time_col, str) else time_col
    middle_filters = [
        (timestamp > low) & (timestamp <= high) for low, high in pairwise(boundaries)
    ]
    return [
        timestamp.isNull() | (timestamp <= boundaries[0]),
        *middle_filters,
        timestamp > boundaries[-1],
    ]
