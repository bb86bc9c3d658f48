"""Example-based tests for column expressions. All VINs and names are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from lotflow.clock import staleness_cutoff
from lotflow.functions import listings, notice_urls, text, vins
from lotflow.notices.lots import parse_lot_lines
from lotflow.schemas import TEXT, build_schema
from lotflow.sources.inputs import create_literal_df

VIN = "1FX00000000000042"


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies column functions and maps each input string to a result tuple."""

    def apply_functions(texts, *functions):
        df = create_literal_df(
            spark, [(value,) for value in texts], build_schema(value=TEXT)
        )
        result_df = df.select(
            "value", *[function(col("value")) for function in functions]
        )
        return {value: tuple(outputs) for value, *outputs in result_df.collect()}

    return apply_functions


def test_each_lot_field_uses_first_matching_token(table):
    expected = {
        f"7 2014 FORD ABC1234 NY {VIN} ACME BANK": (
            7,
            2014,
            "ABC1234",
            "NY",
            "ACME BANK",
        ),
        f"12 2009 TOYOTA XYZ9876 NJ {VIN}": (12, 2009, "TOYOTA", "NJ", None),
        f"105 2020 VW KLM4567 PA {VIN} --": (None, 2020, "KLM4567", "VW", None),
        f"3 1959 FORD {VIN} AB CREDIT": (3, None, "CREDIT", "AB", "AB CREDIT"),
        f"4 2001 KIA AB12 NY {VIN}7": (4, 2001, None, "NY", "7"),
        f"é1 2_ 3é 04 2030 {VIN}\xa0 x y\t\r{VIN} z": (4, None, None, None, "x y"),
        f"\U0001d4001 \U0001f6972 {VIN}": (2, None, None, None, None),
    }
    lines = ["# YEAR MAKE", "5 2001 KIA ABC1234 NY 1FXO0000000000047", *expected]
    parsed_df = parse_lot_lines(
        table("doc_pages", [("u", 1, "\n".join(lines))])
    ).orderBy("line_no")
    fields_df = parsed_df.select(
        "lot_number", "model_year", "license_plate", "state", "lienholder_name"
    )
    assert fields_df.collect() == list(expected.values())
    assert parsed_df.select("vin", "make").distinct().collect() == [(VIN, None)]


def test_extracts_date_borough_and_location_order_from_url(evaluate):
    expected = {
        "sale-050324-brooklyn.pdf": (date(2024, 5, 3), None, "brooklyn", 1),
        "sale-05032024-2-bronx.pdf": (date(2024, 5, 3), None, "bronx", 2),
        "sale_050369_3_queens.pdf": (date(1969, 5, 3), None, "queens", 3),
        "sale-050368-queens-bronx-2.pdf": (date(2068, 5, 3), None, "bronx", 1),
        "sale-5032024-Bronx.pdf": (date(2024, 5, 3), None, None, 1),
        "sale-1122024-0_x.pdf": (date(2024, 11, 2), None, None, 0),
        "sale-1102024.pdf": (date(2024, 1, 10), None, None, 1),
        "12345/0229202499.pdf": (date(2024, 2, 29), None, None, 1),
        "sale-12312261.pdf": (date(2261, 12, 31), None, None, 1),
        "sale-01012262.pdf": (None, "ValueError", None, 1),
        "sale-20240503-bronx.pdf": (None, "ValueError", "bronx", 1),
        "sale-bronx.pdf": (None, "IndexError", "bronx", 1),
    }
    actual = evaluate(
        expected,
        notice_urls.auction_date_from_url,
        notice_urls.date_error_from_url,
        notice_urls.borough_from_url,
        notice_urls.location_order_from_url,
    )
    assert actual == expected


def test_response_filename_uses_header_and_falls_back_to_url(evaluate):
    expected = {
        None: ("b.pdf",),
        "": ("b.pdf",),
        'attachment; filename="x.pdf"; size=3': ('"x.pdf"; size=3',),
        "inline": (None,),
        "filename=": (None,),
    }
    url = lit("https://notices.example/a/b.pdf")
    assert (
        evaluate(expected, lambda header: notice_urls.response_filename(header, url))
        == expected
    )


def test_price_and_mileage_parsers_accept_only_unsigned_integers(evaluate):
    expected = {
        "$12,500": (12500, None, "12500"),
        "$12,500.00": (None, None, "1250000"),
        "-5": (None, None, "5"),
        "0": (0, 0, "0"),
        "5\n": (None, None, "5"),
        "45,000 mi.": (None, 45000, "45000mi"),
        "45 miles": (None, None, "45miles"),
        "9" * 18: (10**18 - 1, 10**18 - 1, "9" * 18),
        "9" * 19: (None, None, "9" * 19),
        "Citroën C_4-X": (None, None, "citroënc_4x"),
    }
    actual = evaluate(
        expected, listings.parse_price, listings.parse_mileage, listings.url_slug
    )
    assert actual == expected


def test_vin_validation_reports_first_failed_check(evaluate):
    expected = {
        "0AHJNPRSXZK000008": ("valid", "X"),
        "0AHJNPRS1ZK000008": ("check_digit", "X"),
        "1" * 17: ("placeholder", "1"),
        "0aHJNPRSXZK000008": ("character", None),
        "0AHJNPRSXZK00000\n": ("character", None),
        "0AHJNPRSXZK000008 ": ("length", None),
        "": ("length", None),
        None: (None, None),
    }
    assert evaluate(expected, vins.vin_verdict, vins.expected_check_digit) == expected


def test_clean_vin_changes_only_spaces_and_ascii_letters(evaluate):
    expected = {" ioq-IOQ ": ("100-100",), "\tßé": ("\tßé",)}
    assert evaluate(expected, vins.clean_vin) == expected


def test_name_normalization_preserves_accents_and_removes_punctuation(evaluate):
    expected = {
        " Crédit_Uni,  n.a. ": ("CRÉDIT UNI N A",),
        "--": (None,),
        None: (None,),
    }
    assert evaluate(expected, text.normal_name) == expected


def test_staleness_cutoff_uses_calendar_months(spark):
    cutoff = staleness_cutoff(datetime(2025, 8, 31, 23, 59))
    assert spark.range(1).select(cutoff).first()[0] == datetime(2025, 2, 28)
