"""Split time series that are too large for one task into time slices.

A window over a whole series runs in a single task. Calculations built on ``Slicing`` process the
slices in parallel, then propagate the small amount of state that crosses slice boundaries.
Results are exact, and when no series is oversized the plan reduces to a plain window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import HOUR, floor_time
from gaugeline.plans.materialize import materialize_lookup_with_metrics
from gaugeline.session import get_max_group_rows

TIME = "event_timestamp"
# Split an oversized slice into at least this many parts, so that a few passes isolate any burst.
_MIN_PARTITIONS = 32
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 500_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that fits each partition in memory and uses all cores on large inputs."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_TASK_ROWS)
    return max(math.ceil(rows / _MAX_TASK_ROWS), parallelism, 1)


@dataclass(frozen=True)
class Slicing:
    """A plan that splits ``oversized`` series by hour, and oversized hours further by ``cuts``.

    ``has_flood`` means a slice is skewed by duplicates of a few points. Splitting cannot distribute
    those, so they must be aggregated before the shuffle. ``row_count`` covers all series.
    """

    keys: Sequence[str]
    oversized: DataFrame | None = None
    cuts: tuple[DataFrame, ...] = ()
    has_flood: bool = False
    row_count: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], point: Sequence[str] = (TIME,)
    ) -> "Slicing":
        """Profile ``rows`` and split until every slice fits. ``point`` is the deduplication key."""
        max_rows = get_max_group_rows(rows.sparkSession)
        is_oversized = F.col("count") > max_rows
        observation = Observation()
        series_counts = (
            rows.groupBy(*keys)
            .count()
            .observe(observation, F.sum("count").alias("rows"))
        )
        oversized, metrics = materialize_lookup_with_metrics(
            series_counts.filter(is_oversized), series=F.count("*")
        )
        slicing = cls(keys, row_count=observation.get.get("rows") or 0)
        if not metrics["series"]:
            return slicing

        slicing = replace(
            slicing, oversized=oversized.select(*keys, F.lit(True).alias("_is_cut"))
        )
        span_micros = F.unix_micros(F.max(TIME)) - F.unix_micros(F.min(TIME))
        distinct_points = F.approx_count_distinct(F.xxhash64(*point), rsd=0.2)
        num_slices = F.greatest(2 * distinct_points / max_rows, F.lit(_MIN_PARTITIONS))
        width = F.when(
            2 * distinct_points > max_rows, F.ceil(span_micros / num_slices)
        ).otherwise(0)
        can_split = F.col("_width") > 0
        while True:
            oversized_slices, metrics = materialize_lookup_with_metrics(
                filter_split_series(slicing.label(rows))
                .groupBy(*keys, "_slice")
                .agg(F.count("*").alias("count"), width.alias("_width"))
                .filter(is_oversized),
                stretches=F.count_if(can_split),
                floods=F.count_if(~can_split),
            )
            if not metrics["stretches"]:
                return replace(slicing, has_flood=metrics["floods"] > 0)
            slicing = replace(
                slicing,
                cuts=(*slicing.cuts, oversized_slices.filter(can_split).drop("count")),
            )

    @property
    def cuts_any(self) -> bool:
        """Whether any series is too large for one task."""
        return self.oversized is not None

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the slice start in epoch microseconds, or null for an unsplit series."""
        if not self.cuts_any:
            return rows.withColumn("_slice", F.lit(None).cast("long"))
        hour_start = F.when(F.col("_is_cut"), F.unix_micros(floor_time(TIME, HOUR)))
        labelled = rows.join(self.oversized, list(self.keys), "left").withColumn(
            "_slice", hour_start
        )
        time_micros = F.unix_micros(TIME)
        subslice_start = F.coalesce(
            time_micros - (time_micros - F.col("_slice")) % F.col("_width"), "_slice"
        )
        for widths in self.cuts:
            labelled = labelled.join(widths, [*self.keys, "_slice"], "left")
            labelled = labelled.withColumn("_slice", subslice_start).drop("_width")
        return labelled.select(*rows.columns, "_slice")


def filter_split_series(labelled: DataFrame) -> DataFrame:
    """Keep only the labelled rows of series that were split into slices."""
    return labelled.filter(F.col("_slice").isNotNull())
