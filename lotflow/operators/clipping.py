"""Iterative per-group sigma clipping of integers, using exact arithmetic.

Spark aggregates each group into sums over narrow value ranges. The number of ranges is bounded
regardless of group size. A pandas UDF then clips on those sums until it converges. If a clipping
bound falls inside a range, the group needs another Spark pass over only the values within its
bounds, which keeps the result exact. Most groups need one pass.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    nullifzero,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    when,
)

from lotflow.operators.joins import lookup_join
from lotflow.operators.unions import union_all
from lotflow.sources.scratch import discard, materialize

# Values that share this many leading bits are bucketed into the same range.
RANGE_BITS = 15


class _Ranges(NamedTuple):
    """One group's ranges as parallel lists, in ascending order. A sum of zeros is `None`."""

    low: list[int]
    high: list[int]
    base: list[int]
    size: list[int]
    offsets: list[Decimal | None]
    squares: list[Decimal | None]


class _ClipResult(NamedTuple):
    """Result of one clipping pass. Unless `settled`, `low` and `high` are bounds still to apply."""

    settled: bool
    cuts: int
    seen: int
    kept: int
    low: int
    high: int
    mean: float


_CLIP_RESULT_SCHEMA = (
    "settled boolean, cuts int, seen long, kept long, low long, high long, mean double"
)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: int = 3,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Iteratively remove values more than `sigmas` standard deviations from the group mean.

    Returns, per group, the number of iterations that removed outliers (`cuts`), the counts of
    `removed` and `kept` values, and the `low`, `high` and `mean` of the kept values.
    """

    @pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip(groups: pd.DataFrame) -> pd.DataFrame:
        ranges = (
            _Ranges(*[array.tolist() for array in group]) for group in groups.values
        )
        return pd.DataFrame(
            [_clip_group(group, sigmas) for group in ranges],
            columns=_ClipResult._fields,
        )

    remaining = df.select(*keys, col(value_col).cast("long").alias("value")).dropna(
        subset="value"
    )
    pass_results = []
    while True:
        summaries = _summarize_ranges(remaining, keys, range_bits)
        clipped = summaries.select(*keys, clip("ranges").alias("outcome"))
        pass_results.append(materialize(clipped.select(*keys, "outcome.*")))
        unconverged = (
            pass_results[-1].filter(~col("settled")).select(*keys, "low", "high")
        )
        if unconverged.isEmpty():
            break
        with_bounds = lookup_join(
            remaining, unconverged, keys, "inner", match_nulls=True
        )
        in_bounds = with_bounds.filter(col("value").between(col("low"), col("high")))
        previous = remaining
        remaining = materialize(in_bounds.drop("low", "high"))
        discard(previous)

    def converged_value(name: str) -> Column:
        return F.max(when(col("settled"), col(name)))

    return (
        union_all(pass_results)
        .groupBy(*keys)
        .agg(
            F.sum("cuts").cast("int").alias("cuts"),
            (F.max("seen") - converged_value("kept")).alias("removed"),
            *[
                converged_value(name).alias(name)
                for name in ("kept", "low", "high", "mean")
            ],
        )
    )


def _summarize_ranges(df: DataFrame, keys: Sequence[str], range_bits: int) -> DataFrame:
    """Aggregate each group into sorted `ranges`. Summing offsets from a base keeps sums small."""
    value = col("value")
    offset_bits = floor(log2(F.abs(value.cast("double")) + 1)) + 1 - range_bits
    offset = pmod(value, F.pow(lit(2), greatest(offset_bits, lit(0))).cast("long"))
    # Most offsets are zero; converting them to null skips the slow decimal arithmetic.
    decimal_offset = nullifzero(offset).cast("decimal(19,0)")
    offsets = df.withColumns({"base": value - offset, "offset": decimal_offset})
    ranges = offsets.groupBy(*keys, "base").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("size"),
        F.sum("offset").alias("offsets"),
        F.sum(col("offset") * col("offset")).alias("squares"),
    )
    sorted_ranges = sort_array(collect_list(struct(*_Ranges._fields)))
    columns = struct(*[f"ranges.{name}" for name in _Ranges._fields])
    return (
        ranges.groupBy(*keys)
        .agg(sorted_ranges.alias("ranges"))
        .withColumn("ranges", columns)
    )


def _moments(
    base: int, size: int, offsets: Decimal | None, squares: Decimal | None
) -> tuple[int, int, int]:
    """Return the count, sum and sum of squares of the values in one range."""
    offset_sum = int(offsets or 0)
    square_sum = int(squares or 0)
    return (
        size,
        size * base + offset_sum,
        size * base * base + 2 * base * offset_sum + square_sum,
    )


def _clip_group(ranges: _Ranges, sigmas: int) -> _ClipResult:
    """Clip one group until it converges or a clipping bound falls inside a range."""
    lows, highs = ranges.low, ranges.high
    moments = map(_moments, ranges.base, ranges.size, ranges.offsets, ranges.squares)
    prefix_sums = [list(accumulate(sums, initial=0)) for sums in zip(*moments)]
    input_count = prefix_sums[0][-1]
    start, stop, iterations = 0, len(lows), 0
    while True:
        count, total, squares = (sums[stop] - sums[start] for sums in prefix_sums)
        # Keep a value if |count * value - total| <= sigmas * sqrt(count * squares - total ** 2).
        margin = isqrt(sigmas**2 * (count * squares - total**2))
        low = max(-((margin - total) // count), lows[start])
        high = min((total + margin) // count, highs[stop - 1])
        if (low, high) == (lows[start], highs[stop - 1]):
            return _ClipResult(
                True, iterations, input_count, count, low, high, total / count
            )
        iterations += 1
        start, stop = bisect_left(highs, low), bisect_right(lows, high)
        if lows[start] < low or highs[stop - 1] > high:
            return _ClipResult(
                False, iterations, input_count, count, low, high, total / count
            )
