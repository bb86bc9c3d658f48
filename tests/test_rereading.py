"""Test parsing pending notice bodies and reloading amended notices. All notices are synthetic."""

import pytest

from lotflow.cli import main
from lotflow.notices.audits import amended_notice_changes
from lotflow.notices.queries import extract_unruled_pdf_tables
from lotflow.plans import ingest
from lotflow.plans.reading import read_pending_notices
from lotflow.schemas import FEED_SCHEMAS
from lotflow.sources.pdf import read_plain_pdf
from tests import builders
from tests.builders import (
    HEADER,
    RUN_TIME,
    SITE,
    Stop,
    draw_table,
    lot,
    make_pdf,
    response,
)
from tests.comparing import assert_rows_equal

VINS = [builders.make_valid_vin(serial) for serial in range(3)]
TABLE = [HEADER, ["1", "2015", "Ka", None, "NY", VINS[0], "Bank"]]
STORED_TABLES = ("staging", "replaced_lots", "doc_rows", "doc_pages")


def url(name):
    return f"{SITE}/{name}-070125.pdf"


def get_table_versions(warehouse):
    return [warehouse.table(name).versions() for name in STORED_TABLES]


@pytest.fixture
def downloads(warehouse_over):
    ruled_pdf, unruled_pdf = (
        make_pdf(draw_table(TABLE, ruled)) for ruled in (True, False)
    )
    return warehouse_over(
        index_pages=[
            (1, "page", RUN_TIME, builders.make_index_page("/ruled-070125.pdf"))
        ],
        responses=[
            *[response(url("ruled"), content=ruled_pdf)] * 2,
            response(url("mistyped"), content=unruled_pdf, content_type="text/html"),
            response(url("cut"), content=ruled_pdf[:99]),
            response(url("refused"), content=ruled_pdf, status_code=400),
            response(url("unanswered"), content=ruled_pdf, status_code=None),
            response(url("read"), content=ruled_pdf),
        ],
        doc_pages=[(url("read"), 1, "stays")],
    )


def test_pending_notice_is_parsed_once_then_ingested(downloads):
    unreadable_row = (url("cut"), 0, 0, "Unreadable", 0)
    parsed_rows = [(url(name), 1, 2, "loaded_url", 1) for name in ("ruled", "mistyped")]
    assert_rows_equal(
        read_pending_notices(downloads, RUN_TIME), [unreadable_row, *parsed_rows]
    )
    versions_before = get_table_versions(downloads)
    assert_rows_equal(read_pending_notices(downloads, RUN_TIME), [unreadable_row])
    assert get_table_versions(downloads) == versions_before

    result = ingest.ingest_notices(downloads, RUN_TIME)
    assert_rows_equal(
        result.lots.select("make", "license_plate", "vin"), [("Ka", None, VINS[0])]
    )
    assert_rows_equal(result.ledger_rows, [(url("ruled"), "loaded_url", RUN_TIME)])


@pytest.mark.parametrize("stop_at", ["doc_rows", "doc_pages"])
def test_restart_completes_partially_written_notices(downloads, stop_once, stop_at):
    stop_once(stop_at)
    with pytest.raises(Stop):
        read_pending_notices(downloads, RUN_TIME)
    read_pending_notices(downloads, RUN_TIME)
    urls = [url("ruled"), url("mistyped")]
    assert_rows_equal(
        downloads.read("doc_rows"),
        [(u, *row) for u in urls for row in enumerate(TABLE)],
    )
    assert_rows_equal(
        downloads.read("doc_pages").select("url"), zip([*urls, url("read")])
    )


def test_daily_command_loads_lots_from_raw_pdfs(downloads, tmp_path):
    path_args = ["--inputs", downloads.inputs.folder, "--state", downloads.state_dir]
    main(["daily", "--read-pdfs", "--export", str(tmp_path), *path_args])
    assert_rows_equal(
        downloads.read("staging").select("url", "vin"), [(url("ruled"), VINS[0])]
    )


def test_read_pending_notices_accepts_custom_reader(downloads):
    pages = read_plain_pdf(make_pdf([], []))
    report_df = read_pending_notices(downloads, RUN_TIME, reader=lambda body: pages)
    assert [row.pages for row in report_df.collect()] == [2, 2, 2]


@pytest.mark.parametrize("stop_at", ["replaced_lots", "staging"])
def test_reload_replaces_only_loadable_amended_notices(
    warehouse_over, stop_once, stop_at
):
    amended, failing, emptied = map(url, ["amended", "failing", "emptied"])
    warehouse = warehouse_over(
        staging=[
            lot(VINS[1], url=notice) for notice in (amended, amended, failing, emptied)
        ],
        responses=[
            response(amended),
            response(failing, status_code=404),
            response(emptied),
        ],
        doc_rows=[
            (u, *row)
            for u in (amended, failing)
            for row in enumerate([*TABLE, TABLE[1]])
        ]
        + [(emptied, 0, HEADER)],
    )
    stop_once(stop_at)
    with pytest.raises(Stop):
        ingest.reload_amended_notices(warehouse, RUN_TIME)
    assert_rows_equal(warehouse.read("staging").select("vin"), [(VINS[1],)] * 4)

    staged_df = ingest.reload_amended_notices(warehouse, RUN_TIME).select(
        "url", "vin", "reloaded"
    )
    unchanged_rows = [(failing, VINS[1], False), (emptied, VINS[1], False)]
    assert_rows_equal(staged_df, [(amended, VINS[0], True)] * 2 + unchanged_rows)
    history_df = warehouse.read("replaced_lots").select("url", "vin", "replaced_at")
    assert_rows_equal(history_df, [(amended, VINS[1], RUN_TIME)] * 2)
    changes_df = amended_notice_changes(
        *map(warehouse.read, ["staging", "doc_rows", "doc_pages"])
    )
    assert {row.url for row in changes_df.collect()} == {failing}

    versions_before = get_table_versions(warehouse)
    ingest.reload_amended_notices(warehouse, RUN_TIME)
    assert get_table_versions(warehouse) == versions_before
