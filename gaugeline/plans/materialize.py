"""Materialization of intermediate results as reliable checkpoints that survive executor loss."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gaugeline.session import get_max_broadcast_bytes
from gaugeline.sources.storage import get_shared_dir

_LOOKUP_BYTES_PER_TASK = 32 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect global aggregate metrics in the same pass."""
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    return materialize(df.observe(observation, *aliased_exprs)), observation.get


def materialize_coalesced(df: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """Materialize ``df`` and coalesce its partitions based on the row count.

    A heavily filtered table would otherwise keep all of its partitions, and each downstream
    shuffle would write a tiny block for every pair of map and reduce tasks.
    """
    checkpointed, observed = materialize_with_metrics(df, rows=F.count("*"))
    return _coalesce_partitions(checkpointed, observed["rows"] / rows_per_task)


def _coalesce_partitions(df: DataFrame, target_partitions: float) -> DataFrame:
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(math.ceil(target_partitions), default_parallelism))


def materialize_lookup_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_lookup``, but also collect global aggregate metrics in the same pass."""
    json_size = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    checkpointed, observed = materialize_with_metrics(
        df, text_bytes=json_size, **metric_exprs
    )
    text_bytes = observed.pop("text_bytes") or 0
    checkpointed = _coalesce_partitions(
        checkpointed, text_bytes / _LOOKUP_BYTES_PER_TASK
    )
    can_broadcast = text_bytes <= get_max_broadcast_bytes(df.sparkSession)
    return (F.broadcast(checkpointed) if can_broadcast else checkpointed), observed


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize an aggregate as a lookup table for joining back to its large source table.

    Spark would otherwise learn the lookup's size only after also shuffling the large side.
    Measuring it first lets a small lookup be broadcast. A large one falls back to a shuffle join,
    where adaptive query execution splits any skewed partitions.
    """
    return materialize_lookup_with_metrics(df)[0]
