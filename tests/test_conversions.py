"""Tests for lossless type conversions, using boundary cases and Python arithmetic as a reference."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import StructType

from lotflow.functions.conversions import convert_lossless, to_lossless_string
from lotflow.schemas import TEXT, build_schema
from lotflow.sources.inputs import create_literal_df
from tests.comparing import assert_rows_equal

INVALID_NUMBERS = [
    "",
    " 4",
    "4 ",
    "4\n",
    "+4",
    "4.",
    ".5",
    "1e3",
    "1,000",
    "-",
    "٤",
    "NaN",
    "1.2.3",
]
REJECT_REASONS = [
    "not_a_number",
    "not_a_date",
    "not_a_boolean",
    "inexact",
    "out_of_range",
]
# For each target type, map input strings to the expected value or reject reason.
CASES = {
    "int": {
        "39610.00": 39610,
        "04": 4,
        "-0": 0,
        "0" * 99 + "7." + "0" * 99: 7,
        "-2147483648": -(2**31),
        "2147483648": "out_of_range",
        "9" * 500: "out_of_range",
        "4.5": "inexact",
        "99999999999.5": "inexact",
    }
    | dict.fromkeys(INVALID_NUMBERS, "not_a_number"),
    "decimal(3,1)": {
        "2": Decimal(2),
        "-0.50": Decimal("-0.5"),
        "0" * 99 + "99.9": Decimal("99.9"),
        "100": "out_of_range",
        "2.45": "inexact",
    }
    | dict.fromkeys(INVALID_NUMBERS, "not_a_number"),
    "double": {
        "2.40": 2.4,
        "-12345678900": -12345678900.0,
        "0.0": 0.0,
        "9007199254740993": "inexact",
        "0." + "0" * 400 + "1": "inexact",
        "9" * 400: "out_of_range",
    }
    | dict.fromkeys(INVALID_NUMBERS, "not_a_number"),
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2025-06-16T00:00:00.000": date(2025, 6, 16),
        "2025-06-16 00:01": "inexact",
    }
    | dict.fromkeys(
        ["2025-02-29", "2025", "2025-6-1", "2025-06-16x", " 2025-06-16"], "not_a_date"
    ),
    "timestamp_ntz": {
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2025-03-09T02:30:00.0000001": "inexact",
        "2025-03-09T02:30:00Z": "not_a_date",
    },
    "boolean": {"Yes": True, "FALSE": False, "1": "not_a_boolean"},
    "binary": {"é": "é".encode()},
    "array<int>": {"1": "unsupported_type"},
}


@pytest.fixture
def convert(spark):
    def convert_strings(texts, type_name):
        df = create_literal_df(
            spark, [(text,) for text in texts], build_schema(text=TEXT)
        )
        conversion = convert_lossless(
            col("text"), StructType.fromDDL(f"column {type_name}")[0]
        )
        results = df.select("text", *conversion).collect()
        assert all(value is None for _, value, reason in results if reason)
        return {text: reason or value for text, value, reason in results}

    return convert_strings


@pytest.mark.parametrize("kind", CASES)
def test_conversion_returns_exact_value_or_reject_reason(convert, kind):
    expected = CASES[kind] | {None: None}
    assert convert(expected, kind) == expected


def test_timestamp_in_local_dst_gap_is_parsed_as_utc(spark):
    field = StructType.fromDDL("column timestamp")[0]
    timestamp_col = convert_lossless(lit("2025-03-09T02:30:00.5"), field).value
    epoch_seconds = datetime(2025, 3, 9, 2, 30, tzinfo=UTC).timestamp() + 0.5
    assert (
        spark.range(1).select(unix_millis(timestamp_col)).first()[0]
        == 1000 * epoch_seconds
    )


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        (
            "double",
            ["-0.000000125", "12345678900", "12345678.5", "2.4", "1" + "0" * 300],
        ),
        ("float", ["0.0001", "-16777216", "0.0"]),
        ("decimal(12,10)", ["0.0000000001", "-2.5000000000"]),
        (
            "timestamp",
            ["2025-03-09 02:30:00.5", "2025-11-02 05:30:00", "1969-12-31 23:59:59.9"],
        ),
        ("date", ["2024-02-29"]),
    ],
)
def test_converted_value_round_trips_to_original_string(spark, kind, texts):
    df = create_literal_df(
        spark, [(text,) for text in [*texts, None]], build_schema(text=TEXT)
    )
    field = StructType.fromDDL(f"column {kind}")[0]
    converted_df = df.withColumn("value", convert_lossless(col("text"), field).value)
    formatted_df = converted_df.select(
        "text", to_lossless_string(col("value"), field.dataType)
    )
    assert_rows_equal(formatted_df, [(text, text) for text in [*texts, None]])


@pytest.mark.parametrize(
    ("kind", "scale", "units"),
    [("tinyint", 0, range(-128, 128)), ("decimal(4,2)", 2, range(-9999, 10_000))],
)
def test_random_string_conversions_match_fraction_arithmetic(
    convert, kind, scale, units
):
    def compute_expected(text):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return "not_a_number"
        scaled = Fraction(text) * 10**scale
        if scaled.denominator > 1:
            return "inexact"
        return Decimal(text) if scaled.numerator in units else "out_of_range"

    rng = Random(scale)
    texts = {
        "".join(rng.choices("-.000127899", k=rng.randint(1, 7))) for _ in range(3000)
    }
    assert convert(texts, kind) == {text: compute_expected(text) for text in texts}
