"""Conversion of Python values to literal columns."""

from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: Any) -> Column:
    """Create a literal column like ``F.lit``, also converting a dict to a map."""
    if isinstance(value, dict):
        return F.create_map(*map(F.lit, chain.from_iterable(value.items())))
    return F.lit(value)
