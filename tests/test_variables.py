"""Tests for storing decoder variables in VARIANT objects."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from lotflow.plans import decode
from lotflow.vehicles import variables
from tests.builders import RUN_TIME, Stop, lot
from tests.comparing import assert_rows_equal

SENTINEL = "Not Applicable"


def test_arbitrary_variable_names_are_deduplicated_and_readable_as_columns(
    warehouse_over, stop_once
):
    input_values = {
        "Doors": "2",
        "DOORS": "",
        'Max. "load"?': "é",
        "": "x",
        "Paint 😀": None,
    }
    attributes = [
        ("a", position, *pair)
        for position, pair in enumerate([*input_values.items(), ("Doors", "late")])
    ]
    warehouse = warehouse_over(
        staging=[lot("a"), lot("unknown")],
        decoded=[{"vin": "old"}],
        vin_attributes=[
            *attributes,
            *attributes,
            ("a", 9, "Make", "Ka"),
            ("a", 10, None, "nameless"),
        ],
    )
    stop_once("decoded")
    with pytest.raises(Stop):
        decode.decode_vehicles(warehouse, RUN_TIME, keep_variables=True)
    assert decode.decode_vehicles(
        warehouse, RUN_TIME, keep_variables=True
    ).dropped.isEmpty()

    packed_df = warehouse.read("further_attributes")
    expected_values = input_values | {"Paint 😀": SENTINEL}
    assert_rows_equal(
        variables.unpack_variables(packed_df),
        [("a", *pair) for pair in expected_values.items()],
    )
    column_mapping = {
        f"column_{position}": name for position, name in enumerate(input_values)
    }
    vehicles_df = warehouse.read("decoded").select("vin", "make")
    expected = [
        ("a", "Ka", *expected_values.values()),
        ("unknown", *[SENTINEL] * 6),
        ("old", *[None] * 6),
    ]
    assert_rows_equal(
        variables.with_variables(vehicles_df, packed_df, column_mapping), expected
    )
    assert_rows_equal(packed_df.selectExpr("variables:['Doors']::int"), [(2,), (None,)])


def test_query_plan_size_is_independent_of_variable_count(warehouse_over, capsys):
    def measure_plan_size(attributes):
        lots = [lot(vin) for vin in {vin for vin, *_ in attributes}]
        warehouse = warehouse_over(staging=lots, vin_attributes=attributes)
        decode.decode_vehicles(warehouse, RUN_TIME, keep_variables=True)
        packed_df = warehouse.read("further_attributes")
        assert_rows_equal(
            variables.unpack_variables(packed_df),
            [(vin, *rest) for vin, _, *rest in attributes],
        )
        max_size_row = packed_df.agg(
            F.max(size(col("variables").cast("map<string, string>")))
        ).first()
        assert max_size_row[0] < 1.1 * variables.VARIABLES_PER_OBJECT
        profile_df = decode.profile_decoded(warehouse)
        profile_df.explain()
        assert profile_df.filter("is_new").count() == len(attributes)
        return len(re.findall(r"#\d+", capsys.readouterr().out))

    skewed_attributes = [
        ("hot" if n % 2 else f"v{n % 500}", n, f"Variable {n}", str(n))
        for n in range(50_000)
    ]
    assert measure_plan_size(skewed_attributes) == pytest.approx(
        measure_plan_size(skewed_attributes[:1]), rel=0.1
    )


def test_add_columns_and_keep_variables_are_mutually_exclusive(warehouse_over):
    with pytest.raises(ValueError, match="either"):
        decode.decode_vehicles(
            warehouse_over(), RUN_TIME, add_columns=True, keep_variables=True
        )
