"""Tests for how running and restarted streams handle corrections to their source tables."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from lotflow.operators.weighted import expand_changes
from lotflow.plans import decode, export
from lotflow.schemas import LONG, TEXT, build_schema
from lotflow.sources.exports import find_published_folder, read_document_texts
from lotflow.sources.inputs import create_literal_df
from lotflow.streaming import lots, notices
from tests.builders import RUN_TIME, Stop, lot, make_valid_vin
from tests.comparing import assert_rows_equal

JULY_DATES = [date(2025, 7, day) for day in (1, 2, 3)]
WITH_NEW_VEHICLES_SQL = "FROM decoded UNION ALL FROM decode_vehicles"


def list_published_files(spark, export_dir):
    """List the published catalog files in order, resolving them as a non-Spark consumer would."""
    partition_dirs = (
        Path(find_published_folder(spark, export_dir), "_days").read_text().split()
    )
    return [
        file
        for partition_dir in partition_dirs
        for file in sorted(Path(export_dir, partition_dir).glob("*.json"))
    ]


def read_published_records(spark, export_dir, field_name="vin"):
    texts = (file.read_text() for file in list_published_files(spark, export_dir))
    return [
        json.loads(line)["records"][field_name]
        for text in texts
        for line in text.splitlines()
    ]


def test_expand_changes_repeats_rows_by_net_weight(spark, many_partitions):
    changes = [
        ("a", 2),
        ("a", -1),
        (None, 700),
        ("gone", 1),
        ("gone", -1),
        ("early", -1),
    ]
    changes_df = create_literal_df(spark, changes, build_schema(vin=TEXT, weight=LONG))
    expanded_df = expand_changes(changes_df, copies_per_run=30).withColumn(
        "task", spark_partition_id()
    )
    actual = expanded_df.collect()
    assert_rows_equal([row[:1] for row in actual], [("a",)] + [(None,)] * 700)
    assert len({row.task for row in actual}) > 3


def test_running_stream_applies_corrections_and_rewrites_only_affected_partitions(
    spark, warehouse_over, table, tmp_path
):
    staged_lots = [
        lot(vin, url=vin, auction_date=day) for vin, day in zip("abc", JULY_DATES)
    ]
    warehouse = warehouse_over(
        staging=[*staged_lots, staged_lots[0] | {"borough": "bronx", "vin": "b"}],
        decoded=[{"vin": "c", "make": "Old"}],
        vin_attributes=[
            ("c", 1, "Make", "New"),
            ("d", 1, "Make", "Kd"),
            ("d", 2, "Doors", "4"),
        ],
    )
    export_dir = str(tmp_path / "catalog")
    stream = lots.publish_catalog(
        warehouse, export_dir, RUN_TIME, "1 second", decode=True
    )
    try:
        stream.processAllAvailable()
        assert read_published_records(spark, export_dir) == [["b"], ["a"], ["b"], ["c"]]
        first_day_files = [
            file
            for file in list_published_files(spark, export_dir)
            if "07-01" in str(file)
        ]

        rescheduled_lots = [lot("d", url="b", auction_date=JULY_DATES[2])] * 2
        warehouse.table("staging").upsert(table("staging", rescheduled_lots), "reload")
        stream.processAllAvailable()
        assert read_published_records(spark, export_dir) == [
            ["b"],
            ["a"],
            ["c", "d", "d"],
        ]

        decode.redecode(warehouse, RUN_TIME)
        stream.processAllAvailable()
        assert read_published_records(spark, export_dir, "make")[-1] == [
            "New",
            "Kd",
            "Kd",
        ]
    finally:
        stream.stop()
    assert (
        list_published_files(spark, export_dir)[: len(first_day_files)]
        == first_day_files
    )
    assert len(list(Path(export_dir).glob("*/auction_date=2025-07-01"))) == 1
    assert_rows_equal(warehouse.read("dropped_attributes"), [("d", "Doors", "4")])
    batch_dir = export.export_catalog(warehouse, str(tmp_path / "batch"), RUN_TIME)
    streamed_df = read_document_texts(spark, find_published_folder(spark, export_dir))
    assert_rows_equal(
        streamed_df.drop("file"), read_document_texts(spark, batch_dir).drop("file")
    )


def test_correction_is_applied_exactly_once_and_only_after_commit(
    spark, warehouse_over, table, tmp_path, stop_once
):
    warehouse = warehouse_over(
        staging=[lot("a")] * 3, decoded=[{"vin": "a"}, {"vin": "b"}]
    )
    staging = warehouse.table("staging")
    export_dir = str(tmp_path / "catalog")

    def publish_and_read():
        lots.publish_catalog(warehouse, export_dir, RUN_TIME).awaitTermination()
        return read_published_records(spark, export_dir)

    assert publish_and_read() == [["a"] * 3]
    stop_once("staging")
    with pytest.raises(Stop):
        staging.upsert(table("staging", [lot("b")]), "lost")
    stop_once("staging", after_commit=True)
    with pytest.raises(Stop):
        staging.upsert(table("staging", [lot("a")] * 2), "kept")
    stop_once("catalog")
    with pytest.raises(StreamingQueryException, match="Stop"):
        publish_and_read()
    assert publish_and_read() == [["a"] * 2]
    staging.delete(table("staging", [lot("a")]), "cancelled")
    assert publish_and_read() == []
    assert read_document_texts(
        spark, find_published_folder(spark, export_dir)
    ).isEmpty()


def test_deleting_lots_splits_or_removes_relisting_episodes(warehouse_over, table):
    retained_vin = make_valid_vin(1)
    deleted_vin = make_valid_vin(2)
    auction_dates = [date(2025, 1, 1) + timedelta(offset) for offset in (0, 60, 120)]
    staged_lots = [
        lot(retained_vin, auction_date=day, url=str(day)) for day in auction_dates
    ]
    warehouse = warehouse_over(
        staging=[*staged_lots, staged_lots[1] | {"vin": deleted_vin}]
    )
    warehouse.table("staging").compact("before_the_start")
    lots.track_relisting_episodes(warehouse).awaitTermination()
    assert warehouse.read("relisting_episodes").count() == 2
    warehouse.table("staging").delete(table("staging", [staged_lots[1]]), "cancelled")
    lots.track_relisting_episodes(warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.read("relisting_episodes"),
        [(retained_vin, day, day, 1) for day in auction_dates[::2]],
    )


def test_removing_ledger_rows_fails_stream_until_restart(warehouse_over, table):
    attempts = [("a", "loaded_url", RUN_TIME), ("b", "HTTPError", RUN_TIME)]
    warehouse = warehouse_over(ledger=attempts)
    stream = notices.watch_ledger_health(warehouse, interval="1 second")
    try:
        stream.processAllAvailable()
        warehouse.table("ledger").replace(table("ledger", attempts[:1]), "restored")
        with pytest.raises(StreamingQueryException, match="ledger has lost rows"):
            stream.processAllAvailable()
    finally:
        stream.stop()
    notices.watch_ledger_health(warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.read("ledger_health").select("attempts", "failures"), [(1, 0)] * 7
    )
