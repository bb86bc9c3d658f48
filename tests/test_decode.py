"""Tests for the decode jobs: audits, schema evolution, corrections and restarts."""

import pytest

from lotflow.plans import decode
from tests.builders import RUN_TIME, lot
from tests.comparing import assert_rows_equal

SENTINEL = "Not Applicable"


def make_vin_attributes(vin, *pairs):
    return [(vin, position, *pair) for position, pair in enumerate(pairs, start=1)]


def test_decode_keeps_first_attribute_value_even_if_null(warehouse_over):
    attributes = [
        ("Trim", None),
        ("Trim", "LE"),
        ("Make", ""),
        ("Body", "Van"),
        ("vin", "x"),
    ]
    warehouse = warehouse_over(
        staging=[lot("a"), lot("a"), lot("unknown")],
        vin_attributes=make_vin_attributes("a", *attributes)[::-1],
    )
    result = decode.decode_vehicles(warehouse, RUN_TIME)
    actual_df = result.vehicles.select("vin", "trim_level", "make", "body_class")
    assert_rows_equal(
        actual_df,
        [("a", SENTINEL, "", SENTINEL), ("unknown", SENTINEL, SENTINEL, SENTINEL)],
    )
    assert_rows_equal(result.dropped, [("a", "Body", "Van")])


def test_subsequent_runs_populate_added_column(warehouse_over, table):
    attributes = make_vin_attributes("a", ("Doors", "2")) + make_vin_attributes(
        "b", ("Doors", "4"), ("DOORS", "5")
    )
    warehouse = warehouse_over(
        staging=[lot("a")], decoded=[{"vin": "old"}], vin_attributes=attributes
    )
    decode.decode_vehicles(warehouse, RUN_TIME, add_columns=True)
    warehouse.table("staging").append(table("staging", [lot("b")]), "later")
    second_result = decode.decode_vehicles(warehouse, RUN_TIME)
    (doors_column,) = [
        name for name, variable in warehouse.attributes().items() if variable == "Doors"
    ]
    doors_df = warehouse.read("decoded").select("vin", doors_column)
    assert_rows_equal(doors_df, [("old", None), ("a", "2"), ("b", "4")])
    assert_rows_equal(second_result.dropped, [("b", "DOORS", "5")])


def test_exceeding_max_columns_fails_before_any_write(warehouse_over):
    attributes = make_vin_attributes("a", ("x", "1"), ("y", "2"))
    warehouse = warehouse_over(staging=[lot("a")], vin_attributes=attributes)
    with pytest.raises(ValueError, match="too many"):
        decode.decode_vehicles(warehouse, RUN_TIME, add_columns=True, max_columns=14)
    assert warehouse.read("decoded").isEmpty()


def test_redecode_updates_only_changed_values_and_is_idempotent(warehouse_over):
    existing_row = {
        "vin": "a",
        "make": "Ka",
        "model": "One",
        "series": None,
        "trim_level": SENTINEL,
    }
    warehouse = warehouse_over(
        decoded=[existing_row, existing_row, existing_row | {"vin": "forgotten"}],
        vin_attributes=make_vin_attributes("a", ("Make", "Kb"), ("Trim", "LE")),
    )
    expected_changes = [
        ("a", "make", "Ka", "Kb", "changed"),
        ("a", "model", "One", None, "cleared"),
        ("a", "trim_level", None, "LE", "filled"),
    ]
    assert_rows_equal(decode.redecode(warehouse, RUN_TIME), expected_changes)
    expected_rows = [("a", "Kb", SENTINEL, None, "LE")] * 2 + [
        ("forgotten", "Ka", "One", None, SENTINEL)
    ]
    assert_rows_equal(warehouse.read("decoded").select(*existing_row), expected_rows)
    assert decode.redecode(warehouse, RUN_TIME).isEmpty()
