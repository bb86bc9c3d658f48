"""Tests for decoding and migrating into a user-owned table, always read back with plain Spark."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lotflow.plans import target_table
from lotflow.sources import filesystem
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.plain_tables import ConcurrentAppendError, PlainTable
from lotflow.vehicles.restoring import restore_texts
from tests.builders import RUN_TIME, Stop, lot
from tests.comparing import assert_rows_equal

SENTINEL = "Not Applicable"
TYPED_SCHEMA = "vin string, Price int, Litres decimal(3,1), Built date"
TYPED_VIN_ATTRIBUTES = [
    (vin, position, variable, value)
    for vin, values in {
        "good": ["39610.00", "02.40", "2015-03-01"],
        "bad": ["9999999999", "2.45", "March"],
        "gaps": [None, SENTINEL],
    }.items()
    for position, (variable, value) in enumerate(
        zip(["Price", "Litres", "Built"], values)
    )
]
TYPED_ROWS = [
    ("good", 39610, Decimal("2.4"), date(2015, 3, 1)),
    ("bad", None, None, None),
    ("gaps", None, None, None),
]
TYPED_REJECTS = [
    ("bad", "Price", "9999999999", "out_of_range"),
    ("bad", "Litres", "2.45", "inexact"),
    ("bad", "Built", "March", "not_a_date"),
]


@pytest.fixture
def users_table(spark, tmp_path):
    def create_table(schema_ddl, rows=(), partition_by=(), name="my cars"):
        table_path = str(tmp_path / name)
        df = create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))
        df.write.partitionBy(*partition_by).parquet(table_path)
        return table_path

    return create_table


def read_audit(warehouse):
    return warehouse.read("target_audit").drop("target")


def test_decode_populates_only_existing_target_columns(
    spark, warehouse_over, users_table, stop_once
):
    pairs = [
        ("Long name B", "first"),
        ("Long name A", "second"),
        ("Wt. `lb`", ""),
        ("MAKE", "Ka"),
    ]
    attributes = [
        ("a", position, *pair) for position, pair in enumerate([*pairs, ("vin", "x")])
    ]
    warehouse = warehouse_over(
        staging=[lot("a"), lot("a"), lot("old")], vin_attributes=attributes
    )
    schema_ddl = "Make string, vin string, `Wt. ``lb``` string, `Long name ` string"
    table_path = users_table(schema_ddl, [("Kb", "old", "1", "2")])
    original_files = {
        file: file.read_bytes() for file in Path(table_path).glob("*.parquet")
    }
    stop_once("my cars")
    with pytest.raises(Stop):
        target_table.decode_into_table(warehouse, table_path, RUN_TIME, name_limit=10)
    assert pq.read_table(table_path).num_rows == 1

    for _ in range(2):
        report_df = target_table.decode_into_table(
            warehouse, table_path, RUN_TIME, name_limit=10
        )
    assert spark.read.parquet(table_path).schema == StructType.fromDDL(schema_ddl)
    assert_rows_equal(
        spark.read.parquet(table_path),
        [("Kb", "old", "1", "2"), (SENTINEL, "a", "", "first")],
    )
    assert all(file.read_bytes() == content for file, content in original_files.items())
    expected_stored = [
        ("Make", True, SENTINEL),
        ("Wt. `lb`", True, ""),
        ("Long name ", True, "first"),
    ]
    assert_rows_equal(report_df.drop("vin"), [*expected_stored, ("MAKE", False, "Ka")])


def test_decode_stores_lossless_casts_and_audits_rejected_values(
    spark, warehouse_over, users_table
):
    lots = [lot(vin) for vin, *_ in TYPED_ROWS]
    warehouse = warehouse_over(staging=lots, vin_attributes=TYPED_VIN_ATTRIBUTES)
    table_path = users_table(TYPED_SCHEMA)
    report_rows = target_table.decode_into_table(
        warehouse, table_path, RUN_TIME
    ).collect()
    assert_rows_equal(spark.read.parquet(table_path), TYPED_ROWS)
    assert_rows_equal(read_audit(warehouse), TYPED_REJECTS)
    assert len(report_rows) == 9
    rejected_rows = [
        (row.vin, row.name, row.value) for row in report_rows if not row.stored
    ]
    assert_rows_equal(rejected_rows, [reject[:3] for reject in TYPED_REJECTS])


def test_retry_with_fresh_state_after_partial_append_writes_each_vin_exactly_once(
    spark, warehouse_over, users_table, monkeypatch, many_partitions
):
    vins = [f"v{i}" for i in range(60)]
    table_path = users_table("vin string, Make string")
    initial_warehouse = warehouse_over(staging=map(lot, vins))
    original_rename = filesystem.rename

    def fail_after_first_parquet_rename(spark, path, new_path):
        original_rename(spark, path, new_path)
        if new_path.endswith(".parquet"):
            monkeypatch.setattr(filesystem, "rename", original_rename)
            raise Stop

    monkeypatch.setattr(filesystem, "rename", fail_after_first_parquet_rename)
    with pytest.raises(Stop):
        target_table.decode_into_table(initial_warehouse, table_path, RUN_TIME)
    assert 0 < pq.read_table(table_path).num_rows < len(vins)
    retry_warehouse = warehouse_over(initial_warehouse.inputs.folder)
    target_table.decode_into_table(retry_warehouse, table_path, RUN_TIME)
    assert_rows_equal(spark.read.parquet(table_path), [(vin, SENTINEL) for vin in vins])
    assert not list(Path(retry_warehouse.state_dir).iterdir())


def test_concurrent_append_rejects_second_writer(spark, warehouse_over, users_table):
    table_path = users_table("vin string, Make string")
    stale_table = PlainTable.open(spark, table_path)
    target_table.decode_into_table(
        warehouse_over(staging=[lot("a")]), table_path, RUN_TIME
    )
    with pytest.raises(ConcurrentAppendError):
        stale_table.append(
            create_literal_df(spark, [("a", "again")], stale_table.schema), "slower"
        )
    PlainTable.open(spark, table_path)
    assert_rows_equal(spark.read.parquet(table_path), [("a", SENTINEL)])


def test_decode_populates_columns_from_merged_schema(
    spark, warehouse_over, users_table
):
    table_path = users_table("vin string, Price int", [("old", 1)])
    spark.sql("SELECT 'newer' AS vin, 1.5 AS Litres").write.mode("append").parquet(
        table_path
    )
    warehouse = warehouse_over(
        staging=[lot("good")], vin_attributes=TYPED_VIN_ATTRIBUTES
    )
    target_table.decode_into_table(warehouse, table_path, RUN_TIME)
    merged_df = spark.read.parquet(table_path, mergeSchema=True).select(
        "vin", "Price", "Litres"
    )
    assert_rows_equal(
        merged_df,
        [("old", 1, None), ("newer", None, Decimal("1.5")), TYPED_ROWS[0][:3]],
    )


def test_migration_preserves_target_partitioning_and_recovers_from_failure(
    spark, warehouse_over, users_table, stop_once
):
    valid_vehicle = {"vin": "a", "make": "K/a", "cylinders": "04", "series": SENTINEL}
    invalid_vehicle = {
        "vin": "b",
        "make": "",
        "cylinders": "V6",
        "series": "GT",
        "model_year": "2015.5",
    }
    warehouse = warehouse_over(
        decoded=[
            valid_vehicle,
            valid_vehicle,
            invalid_vehicle,
            {"vin": "old", "make": "Kc"},
        ]
    )
    schema_ddl = (
        "vin string, `Model Year` smallint, cylinders int, colour string, make string"
    )
    table_path = users_table(
        schema_ddl, [("old", 1999, 8, "red", "Kb")], partition_by=["make"]
    )
    stop_once("target_audit", after_commit=True)
    with pytest.raises(Stop):
        target_table.migrate_to_table(warehouse, table_path, RUN_TIME)
    for _ in range(2):
        report_df = target_table.migrate_to_table(warehouse, table_path, RUN_TIME)

    expected = [
        ("old", 1999, 8, "red", "Kb"),
        ("a", None, 4, None, "K/a"),
        ("b", *[None] * 4),
    ]
    assert_rows_equal(spark.read.parquet(table_path), expected)
    assert list(Path(table_path, "make=K%2Fa").glob("*.parquet"))
    reject_reasons = "Model Year:inexact,cylinders:not_a_number,make:empty_folder_name,series:no_column"
    assert_rows_equal(
        report_df.select("vin", "rejected"),
        [("old", None), ("a", None), ("b", reject_reasons)],
    )


def test_migration_retry_clears_audit_entry_after_column_is_added(
    spark, warehouse_over, users_table, stop_once
):
    warehouse = warehouse_over(
        decoded=[{"vin": "a", "series": "GT", "cylinders": "V6"}]
    )
    table_path = users_table("vin string, cylinders int")
    stop_once("target_audit", after_commit=True)
    with pytest.raises(Stop):
        target_table.migrate_to_table(warehouse, table_path, RUN_TIME)
    spark.sql("SELECT 'b' AS vin, 'LX' AS series").write.mode("append").parquet(
        table_path
    )
    report_df = target_table.migrate_to_table(warehouse, table_path, RUN_TIME)
    expected = [("a", "GT", "cylinders:not_a_number"), ("b", "LX", None)]
    assert_rows_equal(report_df.select("vin", "series", "rejected"), expected)


def test_retype_restores_audited_values_and_recovers_from_failure(
    spark, warehouse_over, users_table, stop_once
):
    attributes = [
        *TYPED_VIN_ATTRIBUTES,
        ("good", 7, "Wt. `lb`", "900"),
        ("bad", 7, "Colour", "red"),
    ]
    warehouse = warehouse_over(
        staging=[lot(row[0]) for row in TYPED_ROWS], vin_attributes=attributes
    )
    source_path = users_table(TYPED_SCHEMA)
    target_path = users_table(
        "Litres double, vin string, Price bigint, `Wt. ``lb``` tinyint", name="new"
    )
    target_table.decode_into_table(warehouse, source_path, RUN_TIME)
    stop_once("new")
    with pytest.raises(Stop):
        target_table.retype_table(warehouse, source_path, target_path, RUN_TIME)
    for _ in range(2):
        target_table.retype_table(warehouse, source_path, target_path, RUN_TIME)

    expected = [
        (2.4, "good", 39610, None),
        (2.45, "bad", 9999999999, None),
        (None, "gaps", None, None),
    ]
    assert_rows_equal(spark.read.parquet(target_path), expected)
    assert_rows_equal(spark.read.parquet(source_path), TYPED_ROWS)
    target_rejects = [
        ("good", "Wt. `lb`", "900", "out_of_range"),
        ("good", "Built", "2015-03-01", "no_column"),
        ("bad", "Built", "March", "no_column"),
        ("bad", "Colour", "red", "no_column"),
    ]
    missing_column_rejects = [
        ("good", "Wt. `lb`", "900", "no_column"),
        target_rejects[-1],
    ]
    audit_df = warehouse.read("target_audit")
    is_new_target = audit_df["target"].endswith("/new")
    assert_rows_equal(audit_df.filter(is_new_target).drop("target"), target_rejects)
    assert_rows_equal(
        audit_df.filter(~is_new_target).drop("target"),
        TYPED_REJECTS + missing_column_rejects,
    )


def test_restore_preserves_existing_values_and_rejects_conflicting_or_null_vins(spark):
    def restore(rows):
        stored_df = create_literal_df(
            spark, rows, StructType.fromDDL("vin string, Make string")
        )
        audit_rows = [
            ("a", "Long B", "2"),
            ("a", "Long A", "1"),
            ("a", "Maker", "x"),
            ("z", "L", "3"),
        ]
        audit_schema = StructType.fromDDL("vin string, name string, value string")
        target_schema = StructType.fromDDL("vin string, Long int, Make string")
        return restore_texts(
            stored_df,
            create_literal_df(spark, audit_rows, audit_schema),
            target_schema,
            name_limit=4,
        )

    restored_df, unrestored_df = restore([("a", "Ka"), ("a", "Ka"), ("b", None)])
    assert_rows_equal(restored_df, [("a", "1", "Ka"), ("b", None, None)])
    assert_rows_equal(unrestored_df, [("a", "Long B", "2"), ("a", "Maker", "x")])
    for rows in ([("a", "Ka"), ("a", "Kb")], [(None, "Ka")]):
        with pytest.raises(ValueError, match="does not identify"):
            restore(rows)


def test_rejects_target_that_lacks_vin_column_or_is_single_file(
    spark, warehouse_over, users_table
):
    table_path = users_table("plate string, Make string")
    with pytest.raises(ValueError, match="text column vin"):
        target_table.decode_into_table(warehouse_over(), table_path, RUN_TIME)
    with pytest.raises(ValueError, match="single file"):
        PlainTable.open(spark, str(next(Path(table_path).glob("*.parquet"))))
