"""Tests for notice, vehicle and auction reports on small synthetic tables with hand-computed results."""

from datetime import date, datetime, timedelta

from tests import builders
from tests.builders import (
    CUTOFF,
    HEADER,
    PRICE_KEY,
    RUN_TIME,
    aggregate,
    lot,
    scrape,
    make_vehicle,
)
from tests.comparing import assert_rows_equal

A, B, C, D, E = sorted(
    builders.make_valid_vin(serial) for serial in (11, 2200, 330000, 44000000, 5555)
)
DAYS = [date(2025, 6, day) for day in (1, 8, 15, 16, 30)]
OTHER_PRICE_KEY = ("Kb", "Two", "2016")
SENTINEL = "Not Applicable"


def test_outage_does_not_end_link_active_period(ask):
    snapshots = [["a.pdf", "a.pdf", "b.pdf"], [], ["a.pdf"], ["b.pdf"]]
    timestamps = [RUN_TIME + timedelta(days=days) for days in (0, 1, 2, 2)]
    pages = [
        (n, "page", timestamps[n], builders.make_index_page(*snapshots[n]))
        for n in range(4)
    ]
    assert_rows_equal(
        ask("notice_link_lifetimes", index_pages=pages).drop("page_url"),
        [
            ("a.pdf", timestamps[0], timestamps[2], 2, 1, False),
            ("b.pdf", timestamps[0], timestamps[3], 2, 2, True),
        ],
    )


def test_recovers_earliest_then_longest_make_before_vin(ask):
    makes = ["Land", "Land  Rover", "ka", "Ka", SENTINEL, " "]
    lines = [f"1 land rover KA {A}", "title", f"2 KA LAND ROVER {B}"]
    lines.append(f"3 Lan Not Applicable {C} Ka")
    result_df = ask(
        "recover_text_makes",
        doc_pages=[("u", 2, "\n".join(lines[2:])), ("u", 1, "\n".join(lines[:2]))],
        decoded=[{"vin": make, "make": make} for make in makes],
    )
    assert_rows_equal(
        result_df, [("u", 1, A, "Land  Rover"), ("u", 3, B, "Ka"), ("u", 4, C, None)]
    )


def test_ledger_reconciliation_reports_each_finding_type(ask):
    loaded, failed = "loaded_url", "HTTPError"
    statuses_by_url = {
        "b": [failed],
        "c": [failed],
        "d": [loaded] * 2,
        "e": [loaded] * 2,
    }
    statuses_by_url["f"] = [loaded, failed]
    ledger = [
        (url, status, RUN_TIME)
        for url, statuses in statuses_by_url.items()
        for status in statuses
    ]
    assert_rows_equal(
        ask(
            "reconcile_ledger",
            ledger=ledger,
            staging=[lot(A, url=url) for url in "abeff"],
        ),
        [
            ("a", 0, 0, 1, None, "unrecorded"),
            ("b", 1, 0, 1, failed, "failed_with_lots"),
            ("c", 1, 0, 0, failed, "failed"),
            ("d", 2, 2, 0, loaded, "loaded_without_lots"),
            ("e", 2, 2, 1, loaded, "loaded_twice"),
            ("f", 2, 1, 2, loaded, "ok"),
        ],
    )


def make_doc_rows(url, *rows, header=HEADER):
    return [(url, row_no, cells) for row_no, cells in enumerate([header, *rows])]


def test_fallback_parser_accuracy_uses_first_line_containing_vin(ask):
    rows = [
        ["105", "2015", "TOYOTA", "ABC1234", "NY", A, None],
        ["2", "", "", "", "", B, ""],
    ]
    pages = [("u", 1, f"105 2015 TOYOTA ABC1234 NY {A}\n7 1999 {A} Bank")]
    result_df = ask(
        "fallback_parser_accuracy", doc_rows=make_doc_rows("u", *rows), doc_pages=pages
    )
    expected_matches = [
        (field, 2, 1, 1, 0, 0) for field in ("model_year", "state", "lienholder_name")
    ]
    assert_rows_equal(
        result_df,
        [
            *expected_matches,
            ("lot_number", 2, 1, 0, 1, 0),
            ("license_plate", 2, 1, 0, 0, 1),
        ],
    )


def test_union_maps_columns_by_first_exact_header_match(ask):
    header = ["ST", "VEHICLE ID", "#", "make", "ST"]
    rows = [[" NY", A, "007", "Ka", "NJ"], header, ["CT", B, "12A"], ["PA"]]
    doc_rows = make_doc_rows("u", *rows, header=header) + make_doc_rows(
        "v", [A], header=["VIN"]
    )
    result_df = ask("union_tables_by_header", doc_rows=doc_rows * 2)
    expected = [(1, 7, None, " NY", A), (3, None, None, "CT", B)]
    assert_rows_equal(
        result_df.select("row_no", "lot_number", "make", "state", "vin"), expected
    )


def test_amendments_compare_distinct_row_versions(ask):
    current_rows = [
        [number, None, None, None, None, vin]
        for number, vin in zip("1234", [A, B, B, D])
    ]
    staged_lots = [
        lot(vin, lot_number=number) for number, vin in [(1, A), (1, A), (2, B), (9, C)]
    ]
    staged_lots.append(lot(E, url="never read again"))
    result_df = ask(
        "amended_notice_changes",
        staging=staged_lots,
        doc_rows=make_doc_rows("u", *current_rows),
    )
    assert_rows_equal(
        result_df.drop("url"),
        [(B, "changed", 1, 2), (C, "removed", 1, 0), (D, "added", 0, 1)],
    )


def test_reissues_require_80_percent_overlap_and_three_shared_valid_vins(ask):
    vins_by_url = {"a": [A, B, C, D, E], "b": [A, B, C, D, "NO VIN"], "c": [A, B, C]}
    vins_by_url |= dict.fromkeys("de", [D, E, "NO VIN"])
    lots = [lot(vin, url=url) for url, vins in vins_by_url.items() for vin in vins]
    assert_rows_equal(ask("reissued_notices", staging=lots * 2), [("a", "b", 4, 0.8)])


def test_vin_validation_reports_first_failed_check(ask):
    # The first and last positions have weights 8 and 2: A (1) and 1 give 10; S (2) and 3 give 22.
    expected_by_vin = {
        "A0000000X00000001": ("valid", "X"),
        "S0000000100000003": ("check_digit", "0"),
        "1" * 17: ("placeholder", "1"),
        "a0000000X00000001": ("character", None),
        "O" * 17: ("character", None),
        "A0000000X00000001 ": ("length", None),
    }
    result_df = ask("validate_vins", staging=[lot(vin) for vin in expected_by_vin] * 2)
    assert_rows_equal(
        result_df, [(vin, 2, *expected) for vin, expected in expected_by_vin.items()]
    )


def test_typo_candidates_are_within_one_edit_of_valid_vin(ask):
    valid_vin = "A0000000X00000001"
    distance_by_typo = {
        " aOQ00000x0000000I ": 0,
        valid_vin[1:]: 1,
        valid_vin + "7": 1,
        "B" + valid_vin[1:]: 1,
    }
    result_df = ask(
        "vin_typo_candidates",
        staging=[lot(vin) for vin in [valid_vin, valid_vin[2:], *distance_by_typo]],
    )
    assert_rows_equal(
        result_df,
        [(vin, valid_vin, distance, 1) for vin, distance in distance_by_typo.items()],
    )


def test_truncated_make_is_not_a_mismatch(ask):
    lots = [
        lot(A, make=make, model_year=year) for make, year in [("k", 2015), ("Ka ", 15)]
    ]
    lots += [lot(A), lot(B, make="X", model_year=1), lot(C, make="X")]
    decoded = [make_vehicle(A), make_vehicle(B, (SENTINEL, "One", None))]
    result_df = ask("notice_decoder_mismatches", staging=lots * 2, decoded=decoded)
    assert_rows_equal(
        result_df, [("u", A, "make", "Ka ", "Ka"), ("u", A, "model_year", "15", "2015")]
    )


def test_relisting_history_counts_distinct_auction_dates(ask):
    lots = [
        lot(vin, auction_date=DAYS[0], url=url)
        for vin in (A, B, "NO VIN")
        for url in "uuv"
    ]
    lots += [lot(vin, auction_date=DAYS[1]) for vin in (A, "NO VIN")]
    expected = [(A, DAYS[0], 1, 2, 2, None, None), (A, DAYS[1], 2, 2, 1, DAYS[0], 7)]
    assert_rows_equal(ask("relisting_history", staging=lots), expected)


def test_returning_lienholder_starts_new_period(ask):
    daily_names = [["b-bank", None, "C"], ["B  BANK."], ["--"], [None], ["B Bank"]]
    lots = [
        lot(A, auction_date=day, lienholder_name=name)
        for day, names in zip(DAYS, daily_names)
        for name in names
    ]
    closed_periods = [
        (A, DAYS[0], DAYS[2], "B BANK", 2),
        (A, DAYS[2], DAYS[4], None, 2),
    ]
    assert_rows_equal(
        ask("lienholder_periods", staging=lots),
        [*closed_periods, (A, DAYS[4], None, "B BANK", 1)],
    )


def test_lienholder_exposure_deduplicates_vehicles(ask):
    liens = [
        (A, "é-bank", 2),
        (A, "É BANK", 3),
        ("NO VIN", "é bank", 2),
        (B, "X", 2),
        (A, "-", 4),
    ]
    result_df = ask(
        "lienholder_exposure",
        staging=[
            lot(vin, lienholder_name=name, auction_date=DAYS[n])
            for vin, name, n in liens
        ],
        decoded=[make_vehicle(A)] * 2,
        price_aggregates=[aggregate()],
    )
    assert_rows_equal(result_df, [("É BANK", 2, 1, 1, 100.0), ("X", 1, 0, 0, None)])


def test_names_of_at_least_eight_characters_group_transitively_within_one_edit(ask):
    counts_by_name = {"ABCDEFGH": 1, "ABCDEFGHI": 2, "XBCDEFGHI": 2}
    lots = [
        lot(A, lienholder_name=name)
        for name, count in counts_by_name.items()
        for _ in range(count)
    ]
    result_df = ask(
        "lienholder_name_groups", staging=[*lots, lot(A, lienholder_name="ABCDEFG")]
    )
    expected_group = [
        (name, count, "ABCDEFGHI", 3) for name, count in counts_by_name.items()
    ]
    assert_rows_equal(result_df, [*expected_group, ("ABCDEFG", 1, "ABCDEFG", 1)])


def test_plate_matching_requires_state_and_digit(ask):
    plates = [
        (C, "ny", "a-1"),
        (B, "NY", "A1"),
        (B, "NJ", "2"),
        (A, "N.J.", "2"),
        (D, "CT", "2"),
    ]
    plates += [
        (vin, *plate) for vin in (D, E) for plate in [("NY", "NO PLATE"), ("-", "9")]
    ]
    lots = [lot(vin, state=state, license_plate=plate) for vin, state, plate in plates]
    expected = [(A, A, 3), (B, A, 3), (C, A, 3), (D, D, 1), (E, E, 1)]
    assert_rows_equal(ask("vehicle_plate_groups", staging=lots), expected)


def test_coverage_groups_unknown_makes_and_breaks_ties_by_code_point(ask):
    model_by_vin = {A: "a", B: "B", C: "", D: SENTINEL, E: None}
    decoded = [
        make_vehicle(vin, (SENTINEL if vin == A else None, model, None))
        for vin, model in model_by_vin.items()
    ]
    result_df = ask("attribute_coverage", decoded=decoded + decoded[:1])
    assert result_df.count() == 12
    assert_rows_equal(
        result_df.filter("attribute = 'model'"), [(None, "model", 5, 2, 2, "B")]
    )


def test_schema_drift_uses_first_attribute_values_of_undecoded_vins(ask):
    attributes = [
        (A, 1, "TRIM", None),
        (A, 2, "TRIM", "x"),
        (B, 1, "TRIM", ""),
        (B, 2, "Trim", "x"),
    ]
    attributes += [
        (B, 3, "vin", "x"),
        (B, 4, None, "x"),
        (C, 1, "Old", "x"),
        (D, 1, "Unstaged", "x"),
    ]
    tables = {"staging": [lot(A), lot(B), lot(C)], "decoded": [make_vehicle(C)]}
    assert_rows_equal(
        ask("detect_schema_drift", vin_attributes=attributes * 2, **tables),
        [("TRIM", 2, 1)],
    )


def test_priced_catalog_reports_each_price_status(ask):
    result_df = ask(
        "priced_catalog",
        staging=[
            lot(vin, auction_date=DAYS[2 if vin == E else 3])
            for vin in (A, A, B, C, D, E)
        ],
        decoded=[
            make_vehicle(A),
            make_vehicle(A),
            make_vehicle(B, OTHER_PRICE_KEY),
            make_vehicle(C, (None, None, None)),
        ],
        price_aggregates=[
            aggregate(),
            aggregate(OTHER_PRICE_KEY, 7, CUTOFF - timedelta(microseconds=1)),
        ],
    )
    expected = [(A, 100.0, "fresh"), (B, 7.0, "stale")]
    expected += [(C, None, "unpriced"), (D, None, "undecoded")]
    assert_rows_equal(result_df.select("vin", "median_price", "price_status"), expected)


def test_top_lots_are_limited_to_five_despite_ties(ask):
    lots = [lot(vin) for vin in "abcdeZy"] + [
        lot("y", lot_number=number) for number in (9, 4)
    ]
    result_df = ask(
        "top_lots_per_auction",
        staging=lots,
        decoded=[make_vehicle(vin) for vin in "abcdeZ"]
        + [make_vehicle("y", OTHER_PRICE_KEY)],
        price_aggregates=[aggregate(), aggregate(OTHER_PRICE_KEY, 101)],
    )
    expected = [
        (rank, vin, 4 if vin == "y" else None) for rank, vin in enumerate("yZabc", 1)
    ]
    assert_rows_equal(result_df.select("place", "vin", "lot_number"), expected)


def test_price_at_auction_uses_scrapes_strictly_before_auction_date(ask):
    before_midnight = datetime(2025, 6, 7, 23)
    midnight = datetime(2025, 6, 8)
    listing_fields = (
        scrape(1, before_midnight, [10])
        + scrape(2, before_midnight, [20, 30])
        + scrape(3, before_midnight, ["call"])
    )
    result_df = ask(
        "lot_price_at_auction",
        staging=[lot(vin, auction_date=day) for vin in (A, A, B) for day in DAYS[:2]],
        decoded=[make_vehicle(A)],
        listing_fields=listing_fields + scrape(4, midnight, [99]),
    )
    assert_rows_equal(
        result_df,
        [(A, DAYS[0], None, None, None), (A, DAYS[1], 2, before_midnight, 25.0)],
    )


def test_rollup_level_distinguishes_null_borough_from_subtotal(ask):
    june, july = date(2025, 6, 1), date(2025, 7, 1)
    lots = [
        lot(A),
        lot(A),
        lot(A, borough="bronx", url="v"),
        lot(B, auction_date=DAYS[4]),
    ]
    assert_rows_equal(
        ask("auction_volume_rollup", staging=lots),
        [
            ("month_borough", june, None, 1, 1, 1, 1),
            ("month_borough", july, None, 1, 1, 1, 1),
            ("month_borough", july, "bronx", 1, 1, 1, 1),
            ("month", june, None, 1, 1, 1, 1),
            ("month", july, None, 2, 2, 2, 1),
            ("borough", None, None, 2, 1, 2, 2),
            ("borough", None, "bronx", 1, 1, 1, 1),
            ("total", None, None, 3, 2, 3, 2),
        ],
    )


def test_facet_counts_include_duplicates_from_both_join_sides(ask):
    decoded = [
        make_vehicle(A),
        make_vehicle(A),
        make_vehicle(B, (SENTINEL, "", "")),
        make_vehicle(C, ("", "", "")),
    ]
    result_df = ask(
        "catalog_facets", staging=list(map(lot, [A, A, A, B, C, D])), decoded=decoded
    )
    make_facets_df = result_df.filter("facet = 'make'").drop("borough", "facet")
    assert_rows_equal(
        make_facets_df,
        [(PRICE_KEY[0], 6, 1, 0.75), (None, 1, 1, 0.125), ("", 1, 1, 0.125)],
    )
