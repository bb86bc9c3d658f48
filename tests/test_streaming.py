"""Test streaming queries with out-of-order batches, injected failures and restarts."""

import os
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotflow.catalog.documents import extract_document_metadata
from lotflow.plans import decode, maintenance
from lotflow.sources.exports import find_published_folder, read_document_texts
from lotflow.sources.inputs import InputTables
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming import lots, notices, pairing, prices, queries
from tests.builders import (
    RUN_TIME,
    Stop,
    lot,
    response,
    make_result_page,
    make_valid_vin,
    write_rows,
    write_tables,
)
from tests.comparing import assert_rows_equal

PRICE_KEY = ("Ka", "One", "2015")


class IncrementalFeed:
    """A test source that feeds one warehouse input table a file at a time."""

    def __init__(self, spark, data_dir, name, folder):
        self.name = name
        self.inbox = folder / "inbox"
        self._numbers = count()
        self.inbox.mkdir()
        self.rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        inputs = InputTables(
            spark, data_dir, {name: str(self.inbox)}, files_per_batch=1
        )
        self.warehouse = Warehouse(inputs, str(folder / "state"))

    def deliver(self, rows):
        file_number = next(self._numbers)
        hidden_path = self.inbox / f"_{file_number}.parquet"
        write_rows(hidden_path, self.name, rows)
        os.utime(hidden_path, (1_000_000_000 + file_number,) * 2)
        hidden_path.rename(self.inbox / f"{file_number}.parquet")


@pytest.fixture
def feed(spark, tmp_path_factory):
    return lambda data_dir, name: IncrementalFeed(
        spark, data_dir, name, tmp_path_factory.mktemp("feed")
    )


@pytest.fixture
def run_roughly(feed, stop_once):
    """Stream a table in three shuffled batches; fail the second after `stop_at` commits, then restart."""

    def run(start_stream, data_dir, name, stop_at):
        source = feed(data_dir, name)
        Random(7).shuffle(source.rows)
        source.deliver(source.rows[0::3])
        start_stream(source.warehouse).awaitTermination()
        source.deliver(source.rows[1::3])
        source.deliver(source.rows[2::3])
        stop_once(stop_at, after_commit=True)
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_stream(source.warehouse).awaitTermination()
        start_stream(source.warehouse).awaitTermination()
        return source.warehouse

    return run


def test_late_arriving_date_merges_two_episodes(feed, empty_dir):
    vin = make_valid_vin(1)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in (0, 60, 120)]
    source = feed(empty_dir, "staging")
    source.deliver([lot(vin, auction_date=days[0]), lot(vin, auction_date=days[2])])
    source.deliver([lot(vin, auction_date=days[1])])
    lots.track_relisting_episodes(source.warehouse).awaitTermination()
    assert_rows_equal(
        source.warehouse.read("relisting_episodes"), [(vin, days[0], days[2], 3)]
    )


def test_timestamp_tie_prefers_initial_row_then_highest_scrape_id(feed, tmp_path):
    tied_time = datetime(2025, 1, 1)
    other_key = ("Kb", "One", "2015")
    initial_rows = [(*other_key, 1, 1, 1.0, None, None, None, tied_time)]
    source = feed(
        write_tables(tmp_path, price_aggregates=initial_rows), "listing_pages"
    )
    for scrape_id, time in [
        (20, tied_time),
        (30, tied_time),
        (10, tied_time),
        (40, tied_time - timedelta(seconds=1)),
    ]:
        html = make_result_page([scrape_id], [])
        source.deliver(
            [
                (scrape_id, *PRICE_KEY, time, html),
                (scrape_id + 1, *other_key, time, html),
            ]
        )
    prices.update_price_aggregates(source.warehouse).awaitTermination()
    aggregates_df = source.warehouse.read("price_aggregates").select(
        "make", "max_price"
    )
    assert_rows_equal(aggregates_df, [("Ka", 30), ("Kb", 1)])


def test_stream_consumes_appends_from_upstream_job(
    spark, warehouse_over, table, tmp_path
):
    upstream = warehouse_over()
    append_paths = {"staging": upstream.path("staging", "*-append-*")}
    downstream = Warehouse(
        InputTables(spark, upstream.inputs.folder, append_paths), str(tmp_path)
    )
    for vin in "ab":
        upstream.table("staging").append(table("staging", [lot(vin)]), "load")
        lots.decode_staged_lots(downstream).awaitTermination()
    assert_rows_equal(downstream.read("decoded").select("vin"), [("a",), ("b",)])


def test_running_stream_loads_notices_queued_after_start(feed, empty_dir, table):
    source = feed(empty_dir, "responses")
    stream = notices.ingest_responses(source.warehouse, interval="1 second")
    try:
        queue = source.warehouse.table("download_queue")
        queue.append(table("download_queue", [("queued", 1)]), "later")
        source.deliver([response("queued"), response("unasked")])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(
        source.warehouse.read("ledger"), [("queued", "Unreadable", RUN_TIME)]
    )


def test_stream_reads_append_iff_committed(warehouse_over, table, stop_once):
    warehouse = warehouse_over(staging=[lot("inherited")])
    for vin, after_commit in [("lost", False), ("committed", True)]:
        stop_once("staging", after_commit)
        with pytest.raises(Stop):
            warehouse.table("staging").append(table("staging", [lot(vin)]), "load")
        lots.decode_staged_lots(warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.read("decoded").select("vin"), [("inherited",), ("committed",)]
    )


def test_catalog_is_complete_after_export_dir_or_tables_change(
    spark, warehouse_over, table, tmp_path
):
    warehouse = warehouse_over(staging=[lot("a")] * 5, decoded=[{"vin": "a"}])

    def publish_and_count(new_lot, export_dir):
        warehouse.table("staging").append(table("staging", [new_lot]), "load")
        lots.publish_catalog(warehouse, str(export_dir), RUN_TIME).awaitTermination()
        published_df = read_document_texts(
            spark, find_published_folder(spark, str(export_dir))
        )
        return sum(
            row.lots for row in extract_document_metadata(published_df).collect()
        )

    assert publish_and_count(lot("undecoded"), tmp_path / "first") == 5
    assert publish_and_count(lot("a", borough="bronx"), tmp_path / "moved") == 6
    decode.decode_vehicles(warehouse, RUN_TIME)
    assert publish_and_count(lot("a", borough="queens"), tmp_path / "moved") == 8
    maintenance.compact_staging(warehouse, RUN_TIME)
    assert (
        publish_and_count(lot("a"), tmp_path / "moved")
        == warehouse.read("staging").count()
        == 5
    )


def test_empty_input_folder_yields_empty_catalog(spark, feed, empty_dir):
    assert queries.stream_catalog_export(
        spark, feed(empty_dir, "staging").warehouse
    ).isEmpty()


def test_unpaired_text_is_removed_from_state_when_matched(feed, empty_dir):
    source = feed(empty_dir, "listing_fields")
    for field, texts, unpaired_count in [
        ("price", ["1", "2", "call"], 3),
        ("mileage", ["7", "", "9"], 0),
    ]:
        source.deliver(
            [
                (1, *PRICE_KEY, RUN_TIME, field, pos, text)
                for pos, text in enumerate(texts)
            ]
        )
        prices.update_price_observations(source.warehouse).awaitTermination()
        assert prices.get_unpaired_texts(source.warehouse).count() == unpaired_count
    assert_rows_equal(
        source.warehouse.read("price_observations"), [(*PRICE_KEY, 1, 7, RUN_TIME)]
    )


def test_batch_updates_state_only_for_its_own_scrapes(feed, empty_dir):
    source = feed(empty_dir, "listing_fields")
    large_price = 10**18 - 1
    time = datetime(1600, 1, 1, microsecond=7)
    source.deliver(
        [
            (n, *PRICE_KEY, time, "price", pos, str(large_price))
            for n in range(300)
            for pos in (-1, 0)
        ]
    )
    source.deliver(
        [
            (7, *PRICE_KEY, time, "mileage", -1, "5 mi."),
            (7, *PRICE_KEY, time, "mileage", 1, "?"),
        ]
    )
    stream = prices.update_price_observations(source.warehouse)
    stream.awaitTermination()
    metrics = stream.recentProgress[1].stateOperators[0]
    assert (metrics.numRowsTotal, metrics.numRowsUpdated, metrics.numRowsRemoved) == (
        599,
        1,
        1,
    )
    assert_rows_equal(
        source.warehouse.read("price_observations"),
        [(*PRICE_KEY, large_price, 5, time)],
    )
    unpaired_df = prices.get_unpaired_texts(source.warehouse).filter("scrape_id = 7")
    assert_rows_equal(
        unpaired_df,
        [
            (7, *PRICE_KEY, time, "price", 0, large_price),
            (7, *PRICE_KEY, time, "mileage", 1, None),
        ],
    )


def test_complete_scrapes_are_paired_in_bulk(feed, empty_dir, tmp_path, monkeypatch):
    original_fn = pairing._meet
    call_log = tmp_path / "visits"

    def record_call(key, batches, state):
        with call_log.open("a") as log:
            log.write("x")
        yield from original_fn(key, batches, state)

    monkeypatch.setattr(pairing, "_meet", record_call)
    source = feed(empty_dir, "listing_fields")
    fields = list(enumerate(["price", "mileage"]))
    rows = [
        (n, *PRICE_KEY, RUN_TIME, field, 0, str(n + offset))
        for n in range(3000)
        for offset, field in fields
    ]
    source.deliver(Random(1).sample(rows * 2, 2 * len(rows)))
    prices.update_price_observations(source.warehouse).awaitTermination()
    expected = [(*PRICE_KEY, n, n + 1, RUN_TIME) for n in range(3000)]
    assert_rows_equal(source.warehouse.read("price_observations"), expected)
    assert 0 < call_log.stat().st_size < 300


def test_price_and_mileage_are_paired_across_chunks(
    feed, empty_dir, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(pairing, "_PORTION_BYTES", 1)
    source = feed(empty_dir, "listing_fields")
    positions = range(-10, 70)
    fields = [("price", 10), ("mileage", 20)]
    rows = [
        (1, *PRICE_KEY, RUN_TIME, field, pos, str(pos + offset))
        for pos in positions
        for field, offset in fields
    ]
    source.deliver(Random(2).sample(rows, len(rows)))
    prices.update_price_observations(source.warehouse).awaitTermination()
    expected = [(*PRICE_KEY, pos + 10, pos + 20, RUN_TIME) for pos in positions]
    assert_rows_equal(source.warehouse.read("price_observations"), expected)


def test_redelivering_complete_scrape_clears_its_unpaired_text(feed, empty_dir):
    source = feed(empty_dir, "listing_fields")
    first, second = ((n, *PRICE_KEY, RUN_TIME, "price", 0, "5") for n in (1, 2))
    source.deliver([first, second])
    source.deliver([first, (1, *PRICE_KEY, RUN_TIME, "mileage", 0, "9")])
    prices.update_price_observations(source.warehouse).awaitTermination()
    assert_rows_equal(
        source.warehouse.read("price_observations"), [(*PRICE_KEY, 5, 9, RUN_TIME)]
    )
    assert_rows_equal(
        prices.get_unpaired_texts(source.warehouse),
        [(2, *PRICE_KEY, RUN_TIME, "price", 0, 5)],
    )
