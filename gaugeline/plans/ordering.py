"""Global row numbering without shuffling all rows into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.plans.materialize import materialize_with_metrics

# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def with_row_index(df: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive zero-based ``position`` in sort order, and its row count."""
    sorted_df = df.orderBy(*order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    rows, metrics = materialize_with_metrics(
        sorted_df.withColumn("_part", F.shiftright("position", _ROW_BITS)),
        rows=F.count("*"),
    )
    partition_offset = F.sum("count").over(
        cumulative_window(Window.orderBy("_part"))
    ) - F.col("count")
    # One row per partition, so the offsets are small enough to broadcast.
    offsets = (
        rows.groupBy("_part").count().select("_part", partition_offset.alias("_before"))
    )
    position = F.col("_before") + F.col("position") % (1 << _ROW_BITS)
    joined = rows.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, position.alias("position")), metrics["rows"]
