"""Conform vehicle attribute strings to a typed schema, with an audit row per rejected value."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from lotflow.functions.attributes import SENTINEL
from lotflow.functions.conversions import convert_lossless
from lotflow.schemas import TEXT

# Rejection reason for a value that has no column in the target table.
NO_COLUMN = "no_column"


class ConformResult(NamedTuple):
    """`rows` in the target schema, and their `rejects` (`vin`, `name`, `value`, `reason`)."""

    rows: DataFrame
    rejects: DataFrame


def get_attribute_fields(schema: StructType) -> dict[str, StructField]:
    """Return all fields except `vin`, keyed by aliases that are safe to use in any expression."""
    if "vin" not in schema.names or schema["vin"].dataType != TEXT or len(schema) < 2:
        raise ValueError(
            "A target table needs a text column vin, and at least one attribute"
        )
    return {
        f"column_{i}": field for i, field in enumerate(schema) if field.name != "vin"
    }


def conform_and_audit(raw_df: DataFrame, schema: StructType) -> ConformResult:
    """Cast string attributes to `schema` and return the typed rows and rejected values.

    `raw_df` must have `vin` and a string column for each alias from `get_attribute_fields`. Each
    value is either converted losslessly, or set to null and rejected under its target column name.
    Only the missing-value sentinel is nulled without an audit row, in columns that cannot store it.
    """
    typed_columns = {"vin": col("vin")}
    audit_structs = []
    for source_column, field in get_attribute_fields(schema).items():
        typed_columns[field.name], reason = convert_lossless(col(source_column), field)
        audit_structs.append(
            struct(*build_audit_columns(lit(field.name), col(source_column), reason))
        )
    audit_df = raw_df.select("vin", inline(array(*audit_structs)))
    return ConformResult(
        raw_df.select(*(typed_columns[name].alias(name) for name in schema.names)),
        audit_df.filter(col("reason").isNotNull() & (col("value") != SENTINEL)),
    )


def build_audit_columns(name: Column, value: Column, reason: Column) -> list[Column]:
    """Build the columns that follow `vin` in the audit row for a rejected value."""
    return [name.alias("name"), value.alias("value"), reason.alias("reason")]


def unpivot_values(columns: dict[str, Column]) -> Column:
    """Unpivot `columns` into one (`name`, `value`) row each."""
    pairs = array(
        *(struct(lit(name), column.alias("value")) for name, column in columns.items())
    )
    return inline(pairs.cast("array<struct<name: string, value: string>>"))
