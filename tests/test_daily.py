"""End-to-end tests of the daily run against its stages' SQL definitions, applied in sequence."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lotflow.plans.daily import daily_run
from lotflow.schemas import STATE_SCHEMAS
from lotflow.sources.exports import find_published_folder, read_document_texts
from lotflow.sources.inputs import SchemaMismatchError
from tests.builders import RUN_TIME, make_index_page

STAGES = [
    ("attempted", "FROM ingest_ledger"),
    ("added_lots", "FROM ingest_notices"),
    ("ledger", "FROM ledger UNION ALL FROM ingest_ledger"),
    ("staging", "FROM staging UNION ALL FROM added_lots"),
    ("added_vehicles", "FROM decode_vehicles"),
    ("dropped_attributes", "FROM audit_dropped_attributes"),
    ("decoded", "FROM decoded UNION ALL FROM added_vehicles"),
    ("due_keys", "FROM stale_price_keys"),
    (
        "refreshed_keys",
        "SELECT make, model, year, true AS refreshed FROM refreshed_statistics",
    ),
    ("price_observations", "FROM refresh_price_observations"),
    ("price_aggregates", "FROM refresh_prices"),
]
WRITTEN_TABLES = [name for name, _ in STAGES if name in STATE_SCHEMAS]


def test_schema_mismatch_in_last_stage_input_fails_before_any_write(
    warehouse_over, tmp_path
):
    warehouse = warehouse_over(
        index_pages=[(1, "page", RUN_TIME, make_index_page("/new.pdf"))]
    )
    pages_path = warehouse.inputs.path("listing_pages")
    pq.write_table(pq.read_table(pages_path).drop_columns("html"), pages_path)
    with pytest.raises(SchemaMismatchError, match="listing_pages.html"):
        daily_run(warehouse, str(tmp_path), RUN_TIME)
    assert not list(Path(warehouse.state_dir).iterdir())
