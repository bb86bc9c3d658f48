"""Tests for the ingest jobs: load statuses, reruns and restarts."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from lotflow.plans import ingest
from lotflow.schemas import BINARY, TEXT, build_schema
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.notice_files import save_notice_files
from tests.builders import (
    HEADER,
    RUN_TIME,
    SITE,
    Stop,
    draw_table,
    make_index_page,
    make_pdf,
    response,
    draw_text,
    make_valid_vin,
)
from tests.comparing import assert_rows_equal

VIN = make_valid_vin(1)
CELLS = ["1", "2015", "Ka", "ABC1234", "NY", VIN, "Bank"]
NOTICE_FILES = {
    "ruled 100%+070125-2-bronx.pdf": make_pdf(draw_table([HEADER, CELLS, CELLS])),
    "older/plain-070225.PDF": make_pdf([draw_text(30, 500, " ".join(CELLS))]),
    "called-off-070325.pdf": make_pdf([]),
    "undated.pdf": make_pdf(draw_table([HEADER, CELLS])),
    "broken.pdf": b"%PDF-",
}
EXPECTED_LOTS = [
    *[(1, 2015, "Ka", "ABC1234", "NY", VIN, "Bank", date(2025, 7, 1), "bronx", 2)] * 2,
    (1, 2015, None, "ABC1234", "NY", VIN, "Bank", date(2025, 7, 2), None, 1),
]


def test_ledger_status_reports_first_applicable_failure(warehouse_over):
    html_headers = {"content_type": "text/html"}
    no_filename_headers = {"content_disposition": "inline"}
    cases = {
        "/unanswered-070125.pdf": (None, "table", "ConnectionError"),
        "/gone-070125.pdf": ({"status_code": 404}, "table", "HTTPError"),
        "/mislabelled-070125.pdf": (html_headers, "table", "loaded_url"),
        "/web-page-070125.pdf": (html_headers, "text", "NotPdf"),
        "/nameless-070125.pdf": (no_filename_headers, "text", "NoFilename"),
        "/unread-and-undated.pdf": ({}, None, "Unreadable"),
        "/undated.pdf": ({}, "table", "IndexError"),
        "/misdated-133125.pdf": ({}, "text", "ValueError"),
        "/called-off-070125.pdf": ({}, "text", "loaded_url"),
    }
    notices = [(SITE + href, *case) for href, case in cases.items()]
    warehouse = warehouse_over(
        index_pages=[(1, "page", RUN_TIME, make_index_page(*cases))],
        responses=[
            response(url, **overrides)
            for url, overrides, _, _ in notices
            if overrides is not None
        ],
        doc_pages=[
            (url, 1, "No sale")
            for url, _, parsed_as, _ in notices
            if parsed_as == "text"
        ],
        doc_rows=[
            (url, row_no, cells)
            for url, _, parsed_as, _ in notices
            for row_no, cells in enumerate([HEADER, CELLS])
            if parsed_as == "table"
        ],
    )
    result = ingest.ingest_notices(warehouse, RUN_TIME)
    assert_rows_equal(
        result.ledger_rows, [(url, status, RUN_TIME) for url, _, _, status in notices]
    )
    assert_rows_equal(result.lots.select("url"), [(SITE + "/mislabelled-070125.pdf",)])


def test_second_run_writes_nothing(warehouse_over, odd_dir):
    warehouse = warehouse_over(odd_dir)
    assert not ingest.ingest_notices(warehouse, RUN_TIME).ledger_rows.isEmpty()
    files_before = set(Path(warehouse.state_dir).rglob("*"))
    assert ingest.ingest_notices(
        warehouse, RUN_TIME + timedelta(days=1)
    ).ledger_rows.isEmpty()
    assert set(Path(warehouse.state_dir).rglob("*")) == files_before


def test_restarted_retry_does_not_duplicate_lots(warehouse_over, stop_once):
    url = f"{SITE}/sale-070125.pdf"
    failed_at = RUN_TIME - timedelta(days=1)
    warehouse = warehouse_over(
        ledger=[(url, "HTTPError", failed_at)],
        responses=[response(url)],
        doc_rows=[(url, 0, HEADER), (url, 1, CELLS)],
    )
    stop_once("ledger")
    with pytest.raises(Stop):
        ingest.retry_failed_notices(warehouse, RUN_TIME)
    ingest.retry_failed_notices(warehouse, RUN_TIME)
    assert warehouse.read("staging").count() == 1
    expected_ledger = [(url, "HTTPError", failed_at), (url, "loaded_url", RUN_TIME)]
    assert_rows_equal(warehouse.read("ledger"), expected_ledger)


def test_saved_files_are_ingested_exactly_once_with_source_urls(
    spark, warehouse_over, tmp_path, stop_once
):
    url_prefix = f"{SITE}/{'long/' * 80}?é="
    notice_dir = str(tmp_path / "saved notices")
    downloads = [
        (url_prefix + name, body)
        for name, body in (NOTICE_FILES | {"empty.pdf": b""}).items()
    ]
    for _ in range(2):
        save_notice_files(
            create_literal_df(spark, downloads, build_schema(url=TEXT, content=BINARY)),
            notice_dir,
        )
    warehouse = warehouse_over()
    stop_once("ledger")
    with pytest.raises(Stop):
        ingest.ingest_notice_files(warehouse, notice_dir, RUN_TIME)
    for _ in range(2):
        ingest.ingest_notice_files(warehouse, notice_dir, RUN_TIME)
    assert_rows_equal(warehouse.read("staging").drop("url"), EXPECTED_LOTS)
    statuses = ["loaded_url"] * 3 + ["IndexError", "Unreadable", "Unreadable"]
    expected_ledger = [
        (url, status, RUN_TIME)
        for (url, _), status in zip(downloads, statuses, strict=True)
    ]
    assert_rows_equal(warehouse.read("ledger"), expected_ledger)


def test_files_without_manifest_use_relative_path_as_url(warehouse_over, tmp_path):
    notice_dir = tmp_path / "queens (010199)"
    (notice_dir / "older").mkdir(parents=True)
    for name, body in NOTICE_FILES.items():
        (notice_dir / name).write_bytes(body)
    result = ingest.ingest_notice_files(warehouse_over(), str(notice_dir), RUN_TIME)
    assert_rows_equal(result.lots.drop("url"), EXPECTED_LOTS)
    assert_rows_equal(
        result.ledger_rows.select("url"), [(name,) for name in NOTICE_FILES]
    )


@pytest.mark.parametrize(("unruled_tables", "make"), [(False, None), (True, "Ka")])
def test_unruled_table_is_parsed_as_table_only_when_enabled(
    warehouse_over, tmp_path, unruled_tables, make
):
    (tmp_path / "sale-070125.pdf").write_bytes(
        make_pdf(draw_table([HEADER, CELLS], ruled=False))
    )
    result = ingest.ingest_notice_files(
        warehouse_over(), str(tmp_path), RUN_TIME, unruled_tables=unruled_tables
    )
    assert_rows_equal(result.lots.select("vin", "make"), [(VIN, make)])
