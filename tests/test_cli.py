"""CLI tests using a small synthetic dataset for a single day."""

from datetime import datetime

import pytest

from lotflow.cli import build_parser, main
from tests.builders import (
    HEADER,
    RUN_TIME,
    SITE,
    make_index_page,
    lot,
    make_pdf,
    response,
    make_result_page,
    make_valid_vin,
)
from tests.comparing import assert_rows_equal

PRICE_KEY = ("Ka", "One", "2015")
VIN = make_valid_vin(1)


@pytest.fixture
def warehouse(warehouse_over):
    url = f"{SITE}/sale-070125.pdf"
    attributes = zip(["Make", "Model", "Model Year"], PRICE_KEY)
    return warehouse_over(
        index_pages=[(1, "page", RUN_TIME, make_index_page("/sale-070125.pdf"))],
        responses=[response(url)],
        doc_rows=[
            (url, 0, HEADER),
            (url, 1, ["1", "2015", "Ka", "P", "NY", VIN, None]),
        ],
        ledger=[("failed", "HTTPError", RUN_TIME)],
        staging=[lot(make_valid_vin(2))],
        vin_attributes=[
            (VIN, position, *attribute) for position, attribute in enumerate(attributes)
        ],
        listing_pages=[
            (1, *PRICE_KEY, RUN_TIME, make_result_page(["$900"], ["5 mi."]))
        ],
        listing_fields=[
            (1, *PRICE_KEY, RUN_TIME, field, 0, "800") for field in ("price", "mileage")
        ],
    )


@pytest.fixture
def run(warehouse):
    path_args = ["--inputs", warehouse.inputs.folder, "--state", warehouse.state_dir]
    return lambda *args: main(
        [*map(str, args), *path_args, "--run-time", RUN_TIME.isoformat()]
    )


def test_reports_reflect_daily_run_output(spark, run, tmp_path):
    run("daily", "--export", tmp_path / "catalog", "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(
        report_df.select("lots", "new_lots", "market_value"), [(2, 1, 900.0)]
    )
    run("query", "top_lots_per_auction", "--output", tmp_path / "top")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "top")).select("vin"), [(VIN,)])


def test_individually_run_stages_log_row_counts(warehouse, run, tmp_path):
    for args in (
        ["ingest"],
        ["decode"],
        ["export", "--export", tmp_path],
        ["refresh-prices"],
    ):
        run(*args)
    log_rows = warehouse.read("run_log").collect()
    counts = {(row.stage, row.measure): row.row_count for row in log_rows}
    assert (
        len(counts) == 12
        and counts["ingest", "lots"] == counts["prices", "aggregates"] == 1
    )
    assert counts["decode", "vins"] == counts["export", "lots"] == 2


@pytest.mark.parametrize(
    ("command", "written", "rows"),
    [
        ("ingest", "staging", 2),
        ("retry", "ledger", 2),
        ("decode", "decoded", 1),
        ("redecode", "decoded", 0),
        ("backfill-prices", "price_aggregates", 1),
        ("compact staging", "staging", 1),
        ("compact ledger", "ledger", 1),
        ("sketch-vehicles", "vehicle_sketches", 1),
        ("stream-urls", "download_queue", 1),
        ("stream-ingest", "staging", 2),
        ("stream-ledger-health", "ledger_health", 7),
        ("stream-decode", "decoded", 1),
        ("stream-episodes", "relisting_episodes", 1),
        ("stream-aggregates", "price_aggregates", 1),
        ("stream-observations", "price_observations", 1),
    ],
)
def test_command_writes_target_table(warehouse, run, command, written, rows):
    run(*command.split())
    assert warehouse.read(written).count() == rows


def test_due_commands_use_configured_urls(run, capsys):
    run("due-notices", "--site-root", "https://other.example")
    assert "https://other.example/sale-070125.pdf" in capsys.readouterr().out
    run("decode")
    run("due-searches", "--search-url", "https://cars.example/%2$s")
    assert "https://cars.example/notapplicable" in capsys.readouterr().out


def test_printed_export_path_can_be_imported(run, tmp_path, capsys):
    run("decode-and-export", "--export", tmp_path)
    run("import-catalog", capsys.readouterr().out.strip())
    assert make_valid_vin(2) in capsys.readouterr().out


def test_ingests_files_from_directory(run, tmp_path, capsys):
    (tmp_path / "old-010121.pdf").write_bytes(make_pdf([]))
    run("ingest-files", tmp_path)
    assert "old-010121.pdf|loaded_url" in capsys.readouterr().out


def test_saved_model_scores_offers_in_later_run(run, tmp_path, capsys):
    run("backfill-prices")
    run("train-valuation", "--model", tmp_path)
    run("score-offers", "--model", tmp_path)
    assert "predicted_price" in capsys.readouterr().out


def test_timezone_aware_run_time_is_converted_to_utc():
    args = [
        "decode",
        "--inputs",
        "a",
        "--state",
        "b",
        "--run-time",
        "2025-06-16T04:00-04:00",
    ]
    assert build_parser().parse_args(args).run_time == datetime(2025, 6, 16, 8)


@pytest.mark.parametrize("wrong", [["--table", "unknown=x"], ["--lots-per-page", "0"]])
def test_rejects_invalid_options(wrong):
    with pytest.raises(SystemExit):
        main(["export", "--inputs", "a", "--state", "b", "--export", "c", *wrong])


@pytest.mark.parametrize("command", [[], ["daily"], ["query"], ["from-database"]])
def test_help_is_printed(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: lotflow" in capsys.readouterr().out
