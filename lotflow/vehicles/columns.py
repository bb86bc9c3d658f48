"""Naming and profiling of the decoded table's attribute columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
)

from lotflow.functions.attributes import (
    SENTINEL,
    blank_or_sentinel_to_null,
    sentinel_to_null,
)
from lotflow.schemas import ATTRIBUTES

_STEM_LENGTH = 40
_HASH_LENGTH = 12


def column_name_for(variable: Column) -> Column:
    """Build a short, sanitized column name for a decoder variable, valid in Parquet and databases.

    A hash of the original name prevents collisions between variables that differ only in case or
    punctuation, and keeps the name deterministic across runs.
    """
    stem = btrim(lower(regexp_replace(variable, "[^A-Za-z0-9]+", "_")), lit("_"))
    hash_suffix = substring(sha2(variable, 256), 1, _HASH_LENGTH)
    return concat_ws("_", lit("attr"), substring(stem, 1, _STEM_LENGTH), hash_suffix)


def _value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` and count rows by `keys`, `attribute` and `value`."""
    unpivoted = df.unpivot(list(keys), list(columns), "attribute", "value")
    return unpivoted.groupBy(*keys, "attribute", "value").agg(count("*").alias("rows"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def profile_columns(decoded: DataFrame) -> DataFrame:
    """Count the null, sentinel and populated rows and the distinct values of each `attribute`."""
    value = col("value")
    return (
        _value_counts(decoded, [], decoded.drop("vin").columns)
        .groupBy("attribute")
        .agg(
            _count_rows_where(value.isNull()).alias("null_rows"),
            _count_rows_where(value == SENTINEL).alias("sentinel_rows"),
            _count_rows_where(value != SENTINEL).alias("value_rows"),
            count_if(value != SENTINEL).alias("distinct_values"),
        )
    )


def attribute_coverage(decoded: DataFrame) -> DataFrame:
    """Count the vehicles with a value and find the most frequent value, per make and attribute."""
    vehicles = decoded.distinct().withColumn("make", sentinel_to_null(col("make")))
    is_populated = blank_or_sentinel_to_null(col("value")).isNotNull()
    frequency_sort_key = when(is_populated, struct(-col("rows"), "value"))
    return (
        _value_counts(
            vehicles, ["make"], [name for name in ATTRIBUTES if name != "make"]
        )
        .groupBy("make", "attribute")
        .agg(
            F.sum("rows").alias("vehicles"),
            _count_rows_where(is_populated).alias("filled"),
            count_if(is_populated).alias("distinct_values"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
        )
    )
