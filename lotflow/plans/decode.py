"""Jobs that populate and update the `decoded` table.

`decoded` is always written last. Until that write commits, the same VINs remain undecoded,
and the earlier writes are idempotent, so they are safe to retry.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lotflow.clock import run_tag
from lotflow.operators.joins import lookup_join
from lotflow.schemas import ATTRIBUTES, TEXT, build_schema
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.scratch import materialize, scratch_scope
from lotflow.sources.tally import Tally
from lotflow.sources.warehouse import Warehouse
from lotflow.vehicles import columns, decoding
from lotflow.vehicles.variables import pack_variables, profile_variables


class DecodeResult(NamedTuple):
    """The rows that one decode added to `decoded` and to `dropped_attributes`."""

    vehicles: DataFrame
    dropped: DataFrame


def decode_vehicles(
    warehouse: Warehouse,
    run_time: datetime,
    add_columns: bool = False,
    max_columns: int | None = None,
    keep_variables: bool = False,
) -> DecodeResult:
    """Decode every staged VIN that has no decoded row yet.

    With `add_columns`, the schema evolves to include a column for each new variable. Existing files
    are not rewritten and read as null in the new columns. If `max_columns` is given, the job fails
    before any write when the number of attribute columns would exceed it.

    With `keep_variables`, new variables are stored in `further_attributes` instead, with no limit.
    """
    if add_columns and keep_variables:
        raise ValueError("New variables either become columns or are kept in objects")
    vins = decoding.find_undecoded_vins(
        warehouse.read("staging"), warehouse.read("decoded")
    )
    if add_columns:
        _add_columns(warehouse, materialize(vins), run_tag(run_time), max_columns)
    return decode_vins(warehouse, vins, run_tag(run_time), keep_variables)


@scratch_scope()
def decode_vins(
    warehouse: Warehouse, undecoded: DataFrame, tag: str, keep_variables: bool = False
) -> DecodeResult:
    """Decode the distinct VINs in `undecoded`, auditing or keeping variables with no column."""
    decoded_table = warehouse.table("decoded")
    audit_table = warehouse.table("dropped_attributes")
    vins = materialize(undecoded)
    if vins.isEmpty():
        return DecodeResult(decoded_table.no_rows(), audit_table.no_rows())
    result = look_up(warehouse, vins, warehouse.attributes())
    if keep_variables:
        warehouse.table("further_attributes").upsert(
            pack_variables(vins, result.dropped), tag
        )
        result = result._replace(dropped=audit_table.no_rows())
    audit_metrics = Tally(dropped=F.count("*"))
    dropped = audit_table.upsert(result.dropped, tag, audit_metrics)
    metrics = Tally(
        audit_metrics, vins=F.count("*"), unknown=count_if(~col("is_known"))
    )
    return DecodeResult(decoded_table.append(result.vehicles, tag, metrics), dropped)


def look_up(
    warehouse: Warehouse,
    vins: DataFrame,
    attributes: Mapping[str, str],
    name_limit: int | None = None,
) -> DecodeResult:
    """Build decoded and audit rows for distinct, materialized `vins` in one decoder output scan."""
    vin_attributes = decoding.lookup_vin_attributes(
        vins, warehouse.read("vin_attributes")
    )
    rows = materialize(
        decoding.build_decoded_and_audit_rows(
            vins, vin_attributes, attributes, name_limit
        )
    )
    is_vehicle_row = col("variable").isNull()
    vehicles = rows.filter(is_vehicle_row).select("vin", "is_known", *attributes)
    return DecodeResult(
        vehicles, rows.filter(~is_vehicle_row).select("vin", "variable", "value")
    )


def register_variables(warehouse: Warehouse, variables: DataFrame, tag: str) -> None:
    """Register a `decoded` column for each `variable`. The variables must not already have one."""
    column_mapping = variables.withColumn(
        "column_name", columns.column_name_for(col("variable"))
    )
    warehouse.table("decoded_columns").append(column_mapping, tag)


@scratch_scope()
def _add_columns(
    warehouse: Warehouse, vins: DataFrame, tag: str, max_columns: int | None
) -> None:
    known_attributes = warehouse.attributes()
    vin_attributes = decoding.lookup_vin_attributes(
        vins, warehouse.read("vin_attributes")
    )
    new_variables = materialize(
        decoding.detect_schema_drift(vin_attributes, known_attributes).select(
            "variable"
        )
    )
    count = new_variables.count()
    if max_columns is not None and len(known_attributes) + count > max_columns:
        raise ValueError(
            f"{count} new decoder variables are too many to become columns"
        )
    if count:
        register_variables(warehouse, new_variables, tag)


def profile_decoded(warehouse: Warehouse) -> DataFrame:
    """Profile the completeness of each variable stored as a column or in `further_attributes`."""
    decoded = warehouse.read("decoded")
    further_table = warehouse.table("further_attributes")
    schema = build_schema(attribute=TEXT, variable=TEXT)
    variables = create_literal_df(
        warehouse.spark, warehouse.attributes().items(), schema
    )
    column_profile = (
        variables.withColumn("is_new", ~col("attribute").isin(*ATTRIBUTES))
        .join(columns.profile_columns(decoded), "attribute", "left")
        .drop("attribute")
        .fillna(0)
    )
    if not further_table.versions():
        return column_profile
    variant_profile = profile_variables(decoded, further_table.read()).withColumn(
        "is_new", lit(True)
    )
    return column_profile.unionByName(variant_profile)


def redecode(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Update stored VINs to match the current decoder output and return the changed values."""
    decoded_table = warehouse.table("decoded")
    existing = decoded_table.read()
    outdated = materialize(
        decoding.find_outdated_vehicles(
            existing, warehouse.read("vin_attributes"), warehouse.attributes()
        )
    )
    if not outdated.isEmpty():
        updates_with_duplicates = lookup_join(
            existing.select("vin"),
            decoding.apply_attribute_corrections(outdated),
            "vin",
            "inner",
        )
        decoded_table.upsert(updates_with_duplicates, f"redecode_{run_tag(run_time)}")
    return decoding.get_attribute_changes(outdated)
