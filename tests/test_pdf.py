"""Test PDF notice parsing. The small files are synthetic, and some are deliberately corrupted."""

from itertools import groupby

import pytest
from pyspark.errors import PythonException

from lotflow.notices import queries
from lotflow.sources.pdf import Page, TextFragment, read_plain_pdf
from tests.builders import draw_table, make_pdf, response, draw_text, write_tables
from tests.comparing import assert_rows_equal, collect_sorted_rows


def make_cell_rows(url, table):
    return [
        (url, r, c, text) for r, row in enumerate(table) for c, text in enumerate(row)
    ]


def write_pdf_responses(folder, **bodies):
    responses = [response(url, content=body) for url, body in bodies.items()]
    return write_tables(folder, responses=responses * 2)


@pytest.mark.parametrize("compress", [False, True])
def test_extracts_text_in_reading_order_regardless_of_draw_order(
    spark, tmp_path, compress
):
    fragments = [(5, 10, "last"), (90, 50.5, " (b) \\ "), (-3, 50.5, "é€ 1 2 3 4 re S")]
    page = [draw_text(*fragment) for fragment in fragments]
    folder = write_pdf_responses(tmp_path, u=make_pdf(page, [], compress=compress))
    expected = [("u", 1, "é€ 1 2 3 4 re S  (b) \\ \nlast", None), ("u", 2, "", None)]
    assert_rows_equal(queries.extract_pdf_pages(spark, folder), expected)


def test_invalid_pdf_yields_one_error_row_without_failing_job(spark, tmp_path):
    valid_pdf = make_pdf([draw_text(1, 1, "fine")], compress=True)
    invalid_pdfs = {
        "empty": b"",
        "html": b"<html>",
        "cut": valid_pdf[:-20],
        "hollow": b"%PDF-1.4\n%%EOF",
        "not plain": make_pdf(["BT 1 0 0 1 5 5 Tm [(ke) 20 (rned)] TJ ET"]),
        "garbled": valid_pdf.replace(b"stream\nx", b"stream\n?"),
    }
    pages_df = queries.extract_pdf_pages(
        spark, write_pdf_responses(tmp_path, good=valid_pdf, **invalid_pdfs)
    )
    assert_rows_equal(
        pages_df,
        [("good", 1, "fine", None)]
        + [(url, 0, None, "Unreadable") for url in invalid_pdfs],
    )


def test_numbers_rows_across_pages_and_ignores_text_outside_tables(spark, tmp_path):
    first_page = draw_table([["#", "VIN"], ["1", None]])
    first_page += [draw_text(60, 504, "no."), draw_text(30, 600, "x")]
    folder = write_pdf_responses(
        tmp_path, u=make_pdf(first_page[::-1], [], draw_table([["#", "VIN"]]))
    )
    expected = make_cell_rows("u", [["# no.", "VIN"], ["1", None], ["#", "VIN"]])
    assert_rows_equal(queries.extract_pdf_cells(spark, folder), expected)


def test_empty_cell_in_unruled_table_does_not_shift_columns(spark, tmp_path):
    table = [["#", "PLATE", "VIN"], ["1", None, "A"], [None, "P2", "B"]]
    page = draw_table(table, ruled=False) + [
        draw_text(30, 600, "Title"),
        draw_text(30, 20, "Footer"),
    ]
    other_pdfs = {"ruled": make_pdf(draw_table(table)), "blank": make_pdf([])}
    folder = write_pdf_responses(tmp_path, u=make_pdf(page), **other_pdfs)
    assert_rows_equal(
        queries.extract_unruled_pdf_tables(spark, folder), make_cell_rows("u", table)
    )


def test_recovers_ruled_tables_with_ruling_lines_removed(spark, sample_dir):
    def read_without_rules(body):
        return [Page(page.pieces, []) for page in read_plain_pdf(body)]

    def collect_table_rows(cells_df):
        by_row = groupby(
            sorted(cells_df.collect(), key=lambda cell: cell[:3]), lambda cell: cell[:2]
        )
        return {(url, *[cell.text for cell in row]) for (url, _), row in by_row}

    expected = collect_table_rows(queries.extract_pdf_cells(spark, sample_dir))
    ruled_urls = {row[0] for row in expected}
    actual = collect_table_rows(
        queries.extract_unruled_pdf_tables(spark, sample_dir, read_without_rules)
    )
    actual = {row for row in actual if row[0] in ruled_urls}
    assert len(actual & expected) >= 0.99 * len(actual | expected)


def test_extract_pdf_pages_accepts_custom_reader(spark, tmp_path):
    def read_form_feeds(body):
        return [
            Page([TextFragment(0, 0, text)], []) for text in body.decode().split("\f")
        ]

    pages_df = queries.extract_pdf_pages(
        spark, write_pdf_responses(tmp_path, u=b"a\fb"), read_form_feeds
    )
    assert collect_sorted_rows(pages_df) == [("u", 1, "a", None), ("u", 2, "b", None)]


def test_missing_reader_dependency_fails_job(spark, tmp_path):
    def raise_import_error(body):
        raise ModuleNotFoundError("some_pdf_library")

    with pytest.raises(PythonException, match="some_pdf_library"):
        queries.extract_pdf_pages(
            spark, write_pdf_responses(tmp_path, u=b"x"), raise_import_error
        ).collect()
