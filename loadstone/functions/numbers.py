"""Small numeric helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and both infinities; null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, else null."""
    return F.when(is_finite(value), value)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
