"""Deduplication index of all stream record keys seen so far, partitioned by key range.

Each range is read and rewritten independently. Sequence numbers increase within a shard, so new
keys go to its last range. That range is closed once it reaches the size limit, and is accessed
again only if a key in that range is redelivered.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeline.operators.deliveries import RECORD_KEY
from gaugeline.plans.materialize import materialize_lookup
from gaugeline.schemas import LONG, STRING, struct
from gaugeline.session import get_max_group_rows
from gaugeline.sources import tables
from gaugeline.streaming.sinks import MICRO_BATCH_COLUMN
from gaugeline.streaming.state import StateTable

_KEY = struct(shard_id=STRING, sequence_number=STRING, micro_batch=LONG, key_range=LONG)
# Per shard: the upper bound of each closed range, and the key count and max key of the open range.
_SHARD = struct(shard_id=STRING, ends=ArrayType(STRING), open_keys=LONG, highest=STRING)


@dataclass(frozen=True)
class KeyIndex:
    """An index of record keys stored under ``path``."""

    path: str

    def admit(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Index and return the records whose keys are in no earlier micro-batch. Idempotent."""
        spark = records.sparkSession
        keys_path = f"{self.path}/keys"
        state_table = StateTable(f"{self.path}/shards", _SHARD)
        shards = materialize_lookup(state_table.before(spark, batch_id))
        upper_bounds = F.coalesce("ends", F.array().cast(_SHARD["ends"].dataType))
        range_index = F.size(
            F.filter(upper_bounds, lambda bound: bound < F.col("sequence_number"))
        )
        records_with_range = records.join(shards, "shard_id", "left").select(
            *records.columns,
            F.lit(batch_id).cast("long").alias(MICRO_BATCH_COLUMN),
            F.xxhash64("shard_id", range_index).alias("key_range"),
            (range_index == F.size(upper_bounds)).alias("is_open"),
        )

        def read_previous_keys(partitions: list[str]) -> DataFrame:
            stored = tables.read_partitions(spark, keys_path, _KEY, partitions)
            return stored.filter(F.col(MICRO_BATCH_COLUMN) < batch_id)

        records_with_range, affected_partitions = tables.get_affected_partitions(
            records_with_range, ["key_range"]
        )
        new_records = records_with_range.join(
            read_previous_keys(affected_partitions), RECORD_KEY, "left_anti"
        )
        new_records, changed_partitions = tables.get_affected_partitions(
            new_records, ["key_range"]
        )
        keys = read_previous_keys(changed_partitions).unionByName(
            new_records.select(*_KEY.names)
        )
        tables.overwrite_partitions(keys, keys_path, ["key_range"])
        state_table.save(
            _update_shard_ranges(shards, new_records.filter("is_open")), batch_id
        )
        return new_records.select(*records.columns)


def _update_shard_ranges(shards: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Update each shard's open range with the new keys, and close the range if it is full."""
    updates = new_keys.select(
        "shard_id", F.lit(None), F.lit(1), "sequence_number"
    ).toDF(*_SHARD.names)
    merged = (
        shards.unionByName(updates)
        .groupBy("shard_id")
        .agg(
            F.flatten(F.collect_list("ends")).alias("ends"),
            F.sum("open_keys").alias("open_keys"),
            F.max("highest").alias("highest"),
        )
    )
    is_full = F.col("open_keys") >= get_max_group_rows(shards.sparkSession)
    extended_bounds = F.array_append("ends", F.col("highest"))
    return merged.withColumns(
        {
            "ends": F.when(is_full, extended_bounds).otherwise(F.col("ends")),
            "open_keys": F.when(is_full, 0).otherwise(F.col("open_keys")),
        }
    )
