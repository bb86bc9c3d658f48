"""Helpers for running the SQL definitions in DuckDB and comparing results as multisets of rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from lotflow import definitions, schemas

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
LINKS_SCHEMA = schemas.build_schema(
    page_id=schemas.LONG, link_no=schemas.INT, href=schemas.TEXT
)


def to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def sort_key(row):
    """Sort by non-float values first, so that floating-point rounding cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(source):
    rows = source.collect() if hasattr(source, "collect") else source
    return sorted(map(tuple, rows), key=sort_key)


def same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that two DataFrames or lists have the same rows, duplicates included, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
