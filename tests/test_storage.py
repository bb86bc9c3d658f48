"""Test state tables, input schema validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotflow.schemas import LONG, TEXT, build_schema
from lotflow.sources import scratch, tables
from lotflow.sources.inputs import InputTables, SchemaMismatchError, create_literal_df
from lotflow.sources.tally import Tally, read_saved_counts
from lotflow.sources.versions import VersionedFolder
from lotflow.sources.warehouse import scan_table, create_working_copy
from tests.builders import RUN_TIME, Stop
from tests.comparing import assert_rows_equal

KEY_VALUE_SCHEMA = build_schema(k=TEXT, v=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def stored(spark, tmp_path):
    return tables.StateTable(
        VersionedFolder(spark, str(tmp_path / "pairs")), KEY_VALUE_SCHEMA, key=["k"]
    )


def test_writes_apply_in_order(stored, pairs):
    assert_rows_equal(stored.read(), [])
    stored.append(pairs(("a", 1), ("a", 1), ("b", 1), ("c", 1)), "one")
    stored.upsert(pairs(("a", 2), ("d", 2)), "two")
    stored.append(pairs(("a", 3), ("b", 3)), "three")
    previous_df = stored.read()
    stored.upsert(pairs(("b", 4), ("b", 5), ("d", 4)), "four")
    assert_rows_equal(
        stored.read(), [("a", 2), ("a", 3), ("b", 4), ("b", 5), ("c", 1), ("d", 4)]
    )
    assert_rows_equal(
        previous_df, [("a", 2), ("a", 3), ("b", 1), ("b", 3), ("c", 1), ("d", 2)]
    )
    stored.replace(pairs(("z", 0)), "five")
    assert_rows_equal(stored.read(), [("z", 0)])
    assert_rows_equal(stored.changes("two"), [("a", 2), ("d", 2)])


def test_append_resolves_columns_by_name_and_rejects_missing_columns(stored, pairs):
    stored.append(pairs(("a", 1)).select(lit("extra"), "v", "k"), "one")
    with pytest.raises(AnalysisException):
        stored.append(pairs(("b", 2)).drop("v"), "two")
    assert_rows_equal(stored.widened(note=TEXT).read(), [("a", 1, None)])


def test_uncommitted_write_is_not_visible(stored, pairs, stop_once):
    stored.append(pairs(("a", 1)), "one")
    stop_once("pairs")
    with pytest.raises(Stop):
        stored.upsert(pairs(("a", 2)), "two")
    assert_rows_equal(stored.read(), [("a", 1)])
    stored.upsert(pairs(("a", 3)), "two")
    assert_rows_equal(stored.read(), [("a", 3)])


def test_upserts_are_compacted_into_snapshot(stored, pairs, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_SNAPSHOT", 2)
    for value, key in enumerate("abac"):
        stored.upsert(pairs((key, value)), "batch")
    assert [version.kind for version in stored.versions()] == [
        "snapshot",
        "upsert",
        "upsert",
    ]
    assert_rows_equal(stored.read(), [("a", 2), ("b", 1), ("c", 3)])


def test_deleted_keys_are_absent_until_reinserted(stored, pairs):
    stored.append(pairs(("a", 1), ("b", 1), ("c", 1)), "one")
    stored.delete(pairs(("a", 0), ("b", 0)), "two")
    assert_rows_equal(stored.read(), [("c", 1)])
    stored.append(pairs(("a", 3)), "two")
    assert_rows_equal(stored.read(), [("a", 3), ("c", 1)])
    assert_rows_equal(stored.changes("two"), [("a", 3)])


def test_write_metrics_add_no_jobs_and_count_only_committed_writes(
    spark, stored, pairs, stop_once
):
    df = pairs(("a", 1), ("b", 5), ("b", 5)).distinct()
    tracker = spark.sparkContext.statusTracker()

    def count_append_jobs(tally):
        last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
        stored.append(df, "run", tally)
        return max(tracker.getJobIdsForGroup()) - last_job_id

    stop_once("pairs")
    with pytest.raises(Stop):
        count_append_jobs(Tally(total=F.sum("v")))
    assert count_append_jobs(Tally(total=F.sum("v"))) == count_append_jobs(None)
    stored.append(pairs(), "run", Tally(total=F.sum("v")))
    assert read_saved_counts(stored.folder, "run") == [{"total": 6}, {"total": 0}]


def test_working_copy_inherits_state_without_modifying_source(
    spark, warehouse_over, table
):
    input_row, appended_row, trial_row = [
        (url, "loaded_url", RUN_TIME) for url in "abc"
    ]
    warehouse = warehouse_over(ledger=[input_row])
    warehouse.table("ledger").append(table("ledger", [appended_row]), "real")
    working_copy = create_working_copy(spark, warehouse)
    working_copy.table("ledger").append(table("ledger", [trial_row]), "trial")
    assert_rows_equal(working_copy.read("ledger"), [input_row, appended_row, trial_row])
    assert_rows_equal(scan_table(spark, warehouse, "ledger"), [input_row, appended_row])
    assert_rows_equal(
        scan_table(spark, Path(warehouse.inputs.folder), "ledger"), [input_row]
    )


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"url": ["a"], "status": [1]}), tmp_path / "elsewhere.parquet"
    )
    inputs = InputTables(
        spark, "unused", {"ledger": str(tmp_path / "elsewhere.parquet")}
    )
    with pytest.raises(
        SchemaMismatchError, match="status is bigint.*process_time is absent"
    ):
        inputs.check_schemas(["ledger"])


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    files = scratch.materialize(pairs(("a", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    before = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        inside = scratch.create_scratch_folder(spark)
    after = scratch.create_scratch_folder(spark)
    assert [Path(folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_materialized_result_outlives_intermediates_until_discarded(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = scratch.materialize_result(
        spark, lambda: scratch.materialize(pairs(("a", 1)))
    )
    (folder,) = set(checkpoint_dir.iterdir()) - existing_paths
    scratch.discard(spark.read.parquet(str(folder)))
    assert_rows_equal(result_df, [("a", 1)])
    scratch.discard(result_df)
    assert not folder.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
