"""Merge a typed table with its audit rows to restore string values for a new schema.

Together they hold every value ever submitted to the table. After widening types or adding columns,
the table can therefore be backfilled without calling the decoder, whose output may have changed
since.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from lotflow.functions.attributes import SENTINEL
from lotflow.functions.conversions import to_lossless_string
from lotflow.operators.joins import anti_join, keep_listed
from lotflow.schemas import TEXT, quoted
from lotflow.sources.scratch import materialize
from lotflow.vehicles.conforming import get_attribute_fields, unpivot_values


class RestoreResult(NamedTuple):
    """`texts` for `conform_and_audit`, and unmapped (`vin`, `name`, `value`) rows in `homeless`."""

    texts: DataFrame
    homeless: DataFrame


def restore_texts(
    df: DataFrame, audit_rows: DataFrame, schema: StructType, name_limit: int
) -> RestoreResult:
    """Map `df` and its `audit_rows` (`vin`, `name`, `value`) to string columns for `schema`.

    Columns are matched by exact name. A missing value is filled from the audit row of that name,
    or else from the first, in name order, that matches when truncated to `name_limit` characters.
    All remaining values except the missing-value sentinel are returned as unmapped.

    Identical rows are deduplicated. Audit rows reference a row only by VIN, so a null VIN or
    conflicting rows for the same VIN raise `ValueError`.
    """
    source_fields = get_attribute_fields(df.schema)
    target_fields = get_attribute_fields(schema)
    source_aliases = {
        field.name: f"stored_{column}" for column, field in source_fields.items()
    }
    string_columns = (
        to_lossless_string(col(quoted(field.name)), field.dataType)
        for field in source_fields.values()
    )
    stored = materialize(
        df.select("vin", *string_columns)
        .toDF("vin", *source_aliases.values())
        .distinct()
    )
    _require_distinct_vins(stored)

    name = col("name")
    entry = struct("name", "value")
    matched_audit = materialize(
        keep_listed(audit_rows.select("vin", "name", "value"), stored.select("vin"))
    )
    first_match_aggs = []
    restored_columns = []
    used_entries = []
    for column, field in target_fields.items():
        name_matches = (name == field.name) | (
            substring(name, 1, name_limit) == field.name
        )
        first_match_aggs.append(F.min(when(name_matches, entry)).alias(column))
        stored_value = (
            col(source_aliases.pop(field.name))
            if field.name in source_aliases
            else lit(None)
        )
        restored_columns.append(
            coalesce(stored_value.cast(TEXT), col(column)["value"]).alias(column)
        )
        used_entries.append(when(stored_value.isNull(), col(column)))
    joined = materialize(
        stored.join(matched_audit.groupBy("vin").agg(*first_match_aggs), "vin", "left")
    )

    unused_audit = anti_join(
        matched_audit, joined.select("vin", inline(array(*used_entries)))
    )
    dropped = stored.select(
        "vin",
        unpivot_values({key: col(alias) for key, alias in source_aliases.items()}),
    )
    unmapped = unused_audit.unionByName(dropped).filter(col("value") != SENTINEL)
    return RestoreResult(joined.select("vin", *restored_columns), unmapped)


def _require_distinct_vins(df: DataFrame) -> None:
    vin_counts = df.groupBy("vin").count()
    if invalid_row := vin_counts.filter(
        (col("count") > 1) | col("vin").isNull()
    ).first():
        raise ValueError(f"The VIN {invalid_row.vin!r} does not identify one row")
