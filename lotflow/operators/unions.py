"""Unions by column name."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_merge_schemas(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_to_schema(dfs: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Conform DataFrames to `schema` and union them. Extra columns are dropped, missing are null."""
    return union_all(df.to(schema) for df in dfs)
