"""Test partitioned state tables against an in-memory reference and check which files they access."""

import dataclasses
from pathlib import Path
from random import Random

import pytest

from lotflow.schemas import LONG, TEXT, build_schema
from lotflow.sources import filesystem, partitioned, warehouse
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.partitioned import PartitionedTable
from lotflow.sources.versions import INPUT_TAG, SNAPSHOT, Version, VersionedFolder
from tests.comparing import assert_rows_equal
from tests.shuffles import count_shuffled_rows

OFFERS_SCHEMA = build_schema(model=TEXT, price=LONG, seen=LONG)
STORED_ROWS = [(f"m{number}", price, 0) for number in range(100) for price in range(10)]


@pytest.fixture
def offers(spark):
    return lambda rows: create_literal_df(spark, rows, OFFERS_SCHEMA)


@pytest.fixture
def empty(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "offers"))
    key_cols = ["model", "price"]
    return PartitionedTable(
        folder, OFFERS_SCHEMA, key_cols, partition_by=["model"], partitions=8
    )


def get_partition_names(files):
    return {Path(file).parent.name for file in files if "part_of_" in str(file)}


def test_write_sequence_matches_in_memory_reference(
    empty, offers, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "WRITES_PER_FOLD", 2)
    rng, expected = Random(3), [row for row in STORED_ROWS[:120] if row[1] < 2]
    offers(expected).write.parquet(input_path := str(tmp_path / "given"))
    table = dataclasses.replace(
        empty, inherited=[Version(SNAPSHOT, INPUT_TAG, input_path)]
    )
    for step, operation in enumerate(
        "upsert append delete upsert upsert resize upsert upsert".split()
    ):
        rows = [(f"m{rng.randrange(14)}", rng.randrange(2), step + 1) for _ in range(6)]
        if operation == "resize":
            assert "fold" in [version.kind for version in table.versions()]
            table = dataclasses.replace(table, partitions=5)
            continue
        getattr(table, operation)(offers(rows), f"step{step}")
        stale_keys = set() if operation == "append" else {row[:2] for row in rows}
        expected = [row for row in expected if row[:2] not in stale_keys] + rows * (
            operation != "delete"
        )
        assert_rows_equal(table.read(), expected)
    models = {row[0] for row in rows}
    assert_rows_equal(
        table.read_matching(offers(rows)), [row for row in expected if row[0] in models]
    )


def test_unaffected_partitions_are_not_scanned_shuffled_or_rewritten(
    empty, offers, monkeypatch, many_partitions
):
    monkeypatch.setattr(partitioned, "WRITES_PER_FOLD", 2)
    empty.replace(offers(STORED_ROWS), "load")
    initial_files = set(Path(empty.folder.path).rglob("*.parquet"))
    for seen in (1, 2, 3):
        empty.upsert(offers([("m7", 0, seen)]), "refresh")
    assert [version.kind for version in empty.versions()][-2:] == ["fold", "upsert"]

    rewritten = get_partition_names(
        set(Path(empty.folder.path).rglob("*.parquet")) - initial_files
    )
    assert len(get_partition_names(initial_files)) == 8 and len(rewritten) == 1
    assert (
        get_partition_names(empty.read_matching(offers([("m7", 5, 0)])).inputFiles())
        == rewritten
    )
    assert 10 <= count_shuffled_rows(empty.read()) < len(STORED_ROWS) / 4
    assert_rows_equal(
        empty.read(),
        [("m7", 0, 3) if row == ("m7", 0, 0) else row for row in STORED_ROWS],
    )
    assert_rows_equal(empty.changes("refresh"), [("m7", 0, seen) for seen in (1, 2, 3)])


def test_upsert_and_lookup_handle_empty_input(empty, offers):
    assert empty.upsert(offers([]), "nothing").isEmpty() and empty.read().isEmpty()
    empty.upsert(offers(STORED_ROWS[:1]), "one")
    assert empty.read_matching(offers([])).isEmpty()


def test_partition_count_grows_with_data_size_and_never_shrinks(spark, empty, offers):
    table = dataclasses.replace(empty, partition_bytes=1 << 20)
    table.fitted().upsert(offers(STORED_ROWS), "load")
    table.fitted().upsert(offers([]), "nothing")
    assert table.fitted().partitions == 1 and empty.fitted().partitions == 8

    size_bytes = filesystem.total_bytes(spark, table.versions()[0].path)
    resized_table = dataclasses.replace(empty, partition_bytes=size_bytes // 5).fitted()
    resized_table.upsert(offers([("m7", 0, 1)]), "refresh")
    assert resized_table.partitions == table.fitted().partitions == 16
    expected = [("m7", 0, 1) if row == ("m7", 0, 0) else row for row in STORED_ROWS]
    assert_rows_equal(table.fitted().read(), expected)


def test_compacted_writes_and_hot_key_do_not_trigger_repartitioning(
    spark, empty, offers, monkeypatch
):
    monkeypatch.setattr(partitioned, "WRITES_PER_FOLD", 1)
    table = dataclasses.replace(empty, partitions=4)
    for step in range(3):
        table.upsert(offers(STORED_ROWS), f"step{step}")
    table.upsert(offers([("hot", price, price) for price in range(20_000)]), "hot")
    version_bytes = filesystem.total_bytes(spark, table.versions()[0].path)
    assert filesystem.total_bytes(spark, table.folder.path) > 8 * version_bytes
    assert (
        dataclasses.replace(table, partition_bytes=version_bytes // 2)
        .fitted()
        .partitions
        == 4
    )


def test_warehouse_partitions_price_observations_by_input_size(
    warehouse_over, sample_dir, monkeypatch
):
    prices = warehouse_over(sample_dir)
    assert prices.table("price_observations").partitions == 1
    size_bytes = filesystem.total_bytes(
        prices.spark, prices.inputs.path("price_observations")
    )
    monkeypatch.setattr(warehouse, "PARTITION_BYTES", size_bytes // 2)
    assert prices.table("price_observations").partitions == 4
    assert (
        dataclasses.replace(prices, partitions=3).table("price_observations").partitions
        == 3
    )
