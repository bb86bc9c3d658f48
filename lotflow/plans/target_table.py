"""Load decoded vehicles into an existing user table with arbitrary attribute columns and types.

The target table has a `vin` column, and its other columns are named after decoder variables.
Databases truncate long identifiers, so variables are matched on the first `name_limit` characters.

No data is lost: values with no matching column, or that cannot be cast losslessly, go to
`target_audit` with a reason. The audit is upserted first, and only the target determines which
VINs are already loaded, so restarts create no duplicates, even with a different state directory.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from lotflow.clock import run_tag
from lotflow.functions.attributes import fill_sentinel, sentinel_to_null
from lotflow.operators.joins import distinct_keys, anti_join, keep_listed
from lotflow.plans.decode import look_up
from lotflow.schemas import TEXT, quoted
from lotflow.sources.database import Database
from lotflow.sources.filesystem import qualify_uri
from lotflow.sources.plain_tables import PlainTable
from lotflow.sources.scratch import materialize, scratch_scope
from lotflow.sources.warehouse import Warehouse
from lotflow.vehicles.conforming import (
    NO_COLUMN,
    get_attribute_fields,
    build_audit_columns,
    conform_and_audit,
    unpivot_values,
)
from lotflow.vehicles.decoding import find_undecoded_vins
from lotflow.vehicles.restoring import restore_texts

# PostgreSQL truncates column names longer than this.
MAX_NAME_LENGTH = 63


class _TargetTable(NamedTuple):
    """A target table's name in the audit, schema, existing rows and append function."""

    name: str
    schema: StructType
    existing: DataFrame
    append: Callable[[DataFrame], None]


def decode_into_table(
    warehouse: Warehouse,
    location: str,
    run_time: datetime,
    name_limit: int = MAX_NAME_LENGTH,
) -> DataFrame:
    """Append a row for each staged VIN missing from the Parquet table at `location`.

    Reads back and returns the run's output: one row (`vin`, `name`, `stored`, `value`) per
    populated column and per audited value.
    """
    table = PlainTable.open(warehouse.spark, location)
    tag = run_tag(run_time)
    _decode_into_target(warehouse, _parquet_target(table, tag), tag, name_limit)

    appended = table.appended(tag)
    string_cols = {
        name: F.col(quoted(name)).cast(TEXT)
        for name in table.schema.names
        if name != "vin"
    }
    unpivoted = appended.select("vin", unpivot_values(string_cols))
    audit_rows = keep_listed(_read_audit_rows(warehouse, table), appended.select("vin"))
    stored = anti_join(unpivoted, audit_rows.select("vin", "name")).withColumn(
        "stored", lit(True)
    )
    combined = stored.unionByName(
        audit_rows.drop("reason").withColumn("stored", lit(False))
    )
    return combined.select(
        "vin", "name", "stored", fill_sentinel(F.col("value")).alias("value")
    )


def decode_into_database(
    warehouse: Warehouse,
    database: Database,
    table: str,
    run_time: datetime,
    name_limit: int = MAX_NAME_LENGTH,
) -> None:
    """Append a row for each staged VIN missing from a database table."""
    _decode_into_target(
        warehouse, _database_target(database, table), run_tag(run_time), name_limit
    )


def migrate_to_table(
    warehouse: Warehouse,
    location: str,
    run_time: datetime,
    name_limit: int = MAX_NAME_LENGTH,
) -> DataFrame:
    """Copy missing `decoded` vehicles to the Parquet table at `location`, deduplicated by VIN.

    Target columns may use `decoded` column names or variable names. Sentinel values become null.
    Returns the whole table, with each VIN's audited values listed in `rejected` as `name:reason`.
    """
    table = PlainTable.open(warehouse.spark, location)
    tag = f"migrate_{run_tag(run_time)}"
    _migrate_to_target(warehouse, _parquet_target(table, tag), tag, name_limit)
    return _read_with_rejected_values(warehouse, table)


def migrate_to_database(
    warehouse: Warehouse,
    database: Database,
    table: str,
    run_time: datetime,
    name_limit: int = MAX_NAME_LENGTH,
) -> None:
    """Copy missing `decoded` vehicles to a database table. See `migrate_to_table`."""
    _migrate_to_target(
        warehouse,
        _database_target(database, table),
        f"migrate_{run_tag(run_time)}",
        name_limit,
    )


def retype_table(
    warehouse: Warehouse,
    old_location: str,
    location: str,
    run_time: datetime,
    name_limit: int = MAX_NAME_LENGTH,
) -> DataFrame:
    """Copy the table at `old_location` to the table at `location`, restoring its audited values.

    The new table may have any schema. Values it cannot store are audited under its own name, so a
    table can be retyped repeatedly. The old table and its audit rows are unchanged, and VINs
    already in the new table are skipped. Returns the new table in the `migrate_to_table` format.
    """
    old, table = (
        PlainTable.open(warehouse.spark, path) for path in (old_location, location)
    )
    tag = f"retype_{run_tag(run_time)}"
    _retype_into_target(warehouse, old, _parquet_target(table, tag), tag, name_limit)
    return _read_with_rejected_values(warehouse, table)


def _parquet_target(table: PlainTable, tag: str) -> _TargetTable:
    name = qualify_uri(table.spark, table.location)
    return _TargetTable(
        name, table.schema, table.read(), partial(table.append, tag=tag)
    )


def _database_target(database: Database, table: str) -> _TargetTable:
    existing = database.scan(table, split_on="vin")
    return _TargetTable(
        table, existing.schema, existing, partial(database.append, table=table)
    )


@scratch_scope()
def _decode_into_target(
    warehouse: Warehouse, target: _TargetTable, tag: str, name_limit: int
) -> None:
    fields = get_attribute_fields(target.schema)
    vins = materialize(find_undecoded_vins(warehouse.read("staging"), target.existing))
    if not vins.isEmpty():
        attributes = {column: field.name for column, field in fields.items()}
        result = look_up(warehouse, vins, attributes, name_limit)
        unmapped_values = result.dropped.select(
            "vin", F.col("variable").alias("name"), "value"
        )
        _append_to_target(warehouse, target, result.vehicles, unmapped_values, tag)


@scratch_scope()
def _migrate_to_target(
    warehouse: Warehouse, target: _TargetTable, tag: str, name_limit: int
) -> None:
    fields = get_attribute_fields(target.schema)
    attributes = warehouse.attributes()
    vehicles = warehouse.read("decoded").dropDuplicates(["vin"])
    missing = materialize(
        vehicles.join(target.existing.select("vin").distinct(), "vin", "anti")
    )
    if missing.isEmpty():
        return
    cleaned_cols = {name: sentinel_to_null(F.col(name)) for name in attributes}
    attribute_by_variable = {
        variable[:name_limit]: name for name, variable in attributes.items()
    }
    source_by_column = {
        column: attribute_by_variable.get(field.name, field.name)
        for column, field in fields.items()
    }
    null_string = lit(None).cast(TEXT)
    mapped_cols = (
        cleaned_cols.get(source, null_string).alias(column)
        for column, source in source_by_column.items()
    )
    unmapped_cols = {
        name: col
        for name, col in cleaned_cols.items()
        if name not in source_by_column.values()
    }
    unmapped_values = missing.select("vin", unpivot_values(unmapped_cols)).dropna(
        subset="value"
    )
    _append_to_target(
        warehouse, target, missing.select("vin", *mapped_cols), unmapped_values, tag
    )


@scratch_scope()
def _retype_into_target(
    warehouse: Warehouse,
    old: PlainTable,
    target: _TargetTable,
    tag: str,
    name_limit: int,
) -> None:
    missing = anti_join(old.read(), distinct_keys(target.existing, "vin"))
    if not missing.isEmpty():
        restored = restore_texts(
            missing, _read_audit_rows(warehouse, old), target.schema, name_limit
        )
        _append_to_target(warehouse, target, *restored, tag)


def _append_to_target(
    warehouse: Warehouse,
    target: _TargetTable,
    raw_rows: DataFrame,
    unmapped_values: DataFrame,
    tag: str,
) -> None:
    typed_rows, rejects = conform_and_audit(raw_rows, target.schema)
    unmapped_rejects = unmapped_values.select(
        "vin", *build_audit_columns(F.col("name"), F.col("value"), lit(NO_COLUMN))
    )
    audit_rows = rejects.union(unmapped_rejects).withColumn("target", lit(target.name))
    audit_table = warehouse.table("target_audit")
    is_first_write = not audit_table.versions()
    previous_audit = audit_table.read().filter(F.col("target") == target.name)
    upserted = audit_table.upsert(audit_rows, tag)
    if not is_first_write:
        # A run that failed before its append may have audited values that now fit the schema.
        previous_rejects = keep_listed(previous_audit, raw_rows.select("vin"))
        stale_rejects = materialize(
            anti_join(previous_rejects, upserted.select("vin", "name"))
        )
        if not stale_rejects.isEmpty():
            audit_table.delete(stale_rejects, tag)
    target.append(typed_rows)


def _read_with_rejected_values(warehouse: Warehouse, table: PlainTable) -> DataFrame:
    column_position = array_position(lit(table.schema.names), F.col("name"))
    entry = struct(
        column_position == 0,
        column_position,
        concat_ws(":", "name", "reason").alias("text"),
    )
    reject_summary = array_join(sort_array(collect_list(entry))["text"], ",")
    rejected = (
        _read_audit_rows(warehouse, table)
        .groupBy("vin")
        .agg(reject_summary.alias("rejected"))
    )
    return table.read().join(rejected, "vin", "left")


def _read_audit_rows(warehouse: Warehouse, table: PlainTable) -> DataFrame:
    matches_target = F.col("target") == qualify_uri(table.spark, table.location)
    return warehouse.read("target_audit").filter(matches_target).drop("target")
