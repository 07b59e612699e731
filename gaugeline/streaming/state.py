"""Table-backed state that persists between micro-batches.

Spark's keyed state functions process all of a key's new rows in a single task. Table-backed state
uses the same skew-resistant operators as the batch jobs, and can be inspected with SQL.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.schemas import LONG, struct
from gaugeline.sources.tables import read_table, write_partitions


@dataclass(frozen=True)
class StateTable:
    """Double-buffered state: writes alternate between two slots so a retry reads the same input."""

    path: str
    schema: StructType

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the state saved by the previous micro-batch."""
        slot_path = f"{self.path}/slot={(batch_id - 1) % 2}"
        stored = read_table(spark, slot_path, struct(self.schema, saved_by=LONG))
        return stored.filter(F.col("saved_by") == batch_id - 1).drop("saved_by")

    def save(self, state: DataFrame, batch_id: int) -> None:
        """Save a full snapshot of the state after a micro-batch."""
        metadata_columns = {
            "saved_by": F.lit(batch_id).cast("long"),
            "slot": F.lit(batch_id % 2),
        }
        snapshot = state.select(*self.schema.names).withColumns(metadata_columns)
        write_partitions(snapshot, self.path, ["slot"], "overwrite")
