"""Grouping and join keys for metric dimensions, since Spark cannot group or join on a map."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dimension_pairs(dimensions: Column | str = "dimensions") -> Column:
    """Return the map entries sorted by key, or an empty array for a null map."""
    return F.coalesce(F.sort_array(F.map_entries(dimensions)), F.array())


def dimension_label(dimensions: Column | str = "dimensions") -> Column:
    """Format the dimensions as comma-separated ``key=value`` pairs, sorted by key."""

    def format_pair(pair: Column) -> Column:
        return F.concat_ws("", pair["key"], F.lit("="), pair["value"])

    # Most series have a single dimension, so they can skip the sort and the interpreted transform.
    fast_path = F.when(
        F.size(dimensions) == 1, format_pair(F.map_entries(dimensions)[0])
    )
    return fast_path.otherwise(
        F.array_join(F.transform(dimension_pairs(dimensions), format_pair), ",")
    )
