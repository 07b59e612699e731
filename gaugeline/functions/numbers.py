"""Numeric helpers for rounding, finiteness checks and counting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_TOLERANCE_PLACES = 9
FLOAT_TOLERANCE = 1e-9
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY per group.
SKETCH_ACCURACY = 2000


def stable_round(value: Column | str, places: int) -> Column:
    """Round half away from zero, independently of summation order.

    Floating-point error can put a mean of 1.005 slightly above or below that value, depending on
    row order. Rounding to nine places first removes the error. NaN and infinities pass through.
    """
    return F.round(F.round(value, FLOAT_TOLERANCE_PLACES), places)


def is_finite(value: Column | str) -> Column:
    """Check that a value is not infinite or NaN (which Spark sorts highest). Null gives null."""
    return F.abs(value) < math.inf


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def distinct_count_lower_bound(value: Column | str) -> Column:
    """Compute a lower bound on the distinct count, capped at 64, using an 8-byte bitmap."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(value)))
    )
