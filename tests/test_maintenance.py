"""Tests for staging table compaction."""

import pytest

from lotflow.plans import maintenance
from tests.builders import RUN_TIME, lot
from tests.comparing import assert_rows_equal


def test_repeated_compaction_preserves_duplicate_counts(warehouse_over, table):
    warehouse = warehouse_over(staging=[lot("a"), lot("a")])
    maintenance.compact_staging(warehouse, RUN_TIME)
    warehouse.table("staging").append(table("staging", [lot("a"), lot("b")]), "later")
    assert warehouse.staged_from(RUN_TIME.date()).count() == 3
    recompacted_df = maintenance.compact_staging(warehouse, RUN_TIME)
    assert_rows_equal(recompacted_df.select("vin", "copies"), [("a", 3), ("b", 1)])


def test_row_count_mismatch_keeps_previous_table_version(warehouse_over, monkeypatch):
    row_counts = [2, 1]
    monkeypatch.setattr(maintenance, "_total_copies", lambda lots_df: row_counts.pop())
    warehouse = warehouse_over(staging=[lot("a"), lot("a")])
    with pytest.raises(maintenance.RowCountMismatchError):
        maintenance.compact_staging(warehouse, RUN_TIME)
    assert warehouse.read("staging").count() == 2
