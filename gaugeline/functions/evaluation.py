"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a payload once per predicate. It does not push filters through a generator.
    """
    return F.explode(F.array(expr))
