"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, ceil, floor, get, size, transform, when


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if branches or lambdas reuse it."""
    return transform(array(value), func)[0]


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between the values at the floor and ceiling of `position`."""
    low = lower.cast("double")
    high = upper.cast("double")
    weight = position - floor(position)
    return when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array, or null if empty."""
    position = (size(values) - 1) * quantile
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return interpolate(lower, upper, position)
