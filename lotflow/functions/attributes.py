"""Helpers for the sentinel value that represents a missing attribute in the decoded table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when

SENTINEL = "Not Applicable"


def fill_sentinel(value: Column) -> Column:
    """Replace null with the sentinel."""
    return coalesce(value, lit(SENTINEL))


def sentinel_to_null(value: Column) -> Column:
    """Replace the sentinel with null. Empty strings are preserved."""
    return nullif(value, lit(SENTINEL))


def blank_or_sentinel_to_null(value: Column) -> Column:
    """Replace both the sentinel and empty strings with null."""
    return when(~value.isin(SENTINEL, ""), value)
