"""Exact arithmetic helpers that avoid floating-point error."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform integer division without the floating-point conversion that `/` applies."""
    return call_function("div", value, lit(divisor))


def band_start(value: Column, width: int) -> Column:
    """Round `value` down to the nearest multiple of `width`."""
    return value - pmod(value, lit(width))


def meets_fraction(count: Column, min_fraction: Fraction, total: Column) -> Column:
    """Check whether the integer `count` is at least `min_fraction` of the integer `total`."""
    return count * min_fraction.denominator >= total * min_fraction.numerator
