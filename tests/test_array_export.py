"""Tests for exporting the catalogue as a single indented JSON array and diffing two editions."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, raise_error
from lotflow.catalog.listing import build_catalog_rows
from lotflow.functions.json_text import to_ascii_json
from lotflow.plans import export
from lotflow.schemas import CATALOG_RECORD_SCHEMA, LONG, TEXT, build_schema
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.single_file import write_single_file
from tests.builders import RUN_TIME
from tests.comparing import assert_rows_equal


def reference_json_array(expected):
    documents = expected.rows("SELECT document FROM export_catalog ORDER BY position")
    return json.dumps([json.loads(text) for (text,) in documents], indent=4)


def make_auction_document(lots, auction_date="2025-07-01"):
    """Build a synthetic auction document from (vin, lot_number, state) tuples."""
    records = dict.fromkeys(CATALOG_RECORD_SCHEMA.names, [None] * len(lots))
    records |= dict(zip(["vin", "lot_number", "state"], map(list, zip(*lots))))
    auction_key = {"auction_date": auction_date, "borough": None, "location_order": 1}
    return {"global": auction_key, "records": records}


def test_string_escaping_matches_json_dumps(spark):
    texts = [
        None,
        "",
        "plain /<>'",
        'a"b\\u00e9',
        "é 😀x\U0010ffff",
        *map(chr, range(0x120)),
    ]
    df = create_literal_df(spark, [(text,) for text in texts], build_schema(text=TEXT))
    result_df = df.select("text", to_ascii_json(col("text")))
    assert_rows_equal(result_df, [(text, json.dumps(text)) for text in texts])


@pytest.mark.parametrize(
    ("offset", "message"), [(9, "leave a gap"), (None, "made-up fault")]
)
def test_failed_write_keeps_existing_file_and_leaves_no_temp_file(
    spark, tmp_path, offset, message
):
    path = tmp_path / "output.json"
    path.write_text("old")
    chunks_df = create_literal_df(
        spark, [(0, "new"), (offset, "er")], build_schema(offset=LONG, text=TEXT)
    )
    offset_or_error = coalesce("offset", raise_error("made-up fault"))
    with pytest.raises(PySparkException, match=message):
        write_single_file(
            chunks_df.repartition(1).withColumn("offset", offset_or_error), str(path)
        )
    assert list(tmp_path.iterdir()) == [path] and path.read_text() == "old"


def test_compares_editions_by_distinct_lot_versions(warehouse_over, tmp_path):
    old_lots = [
        ("same", "01", None),
        ("same", "2", "NY"),
        ("moved", "3", ""),
        ("gone", None, None),
    ]
    new_lots = [
        ("same", 2, "NY"),
        ("same", 1, None),
        ("same", 1, None),
        ("moved", 3, None),
    ]
    extra_lots = [("moved", 3, ""), ("fresh", 4, None)]
    editions = {
        "old": [
            make_auction_document(old_lots, "2025-07-01T00:00:00"),
            make_auction_document([("x", "12A", None)], "2025-07-02"),
        ],
        "new": [
            make_auction_document(new_lots),
            make_auction_document(extra_lots),
            make_auction_document(new_lots, "soon"),
        ],
    }
    for name, documents in editions.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "output.json").write_text(json.dumps(documents))
    # A deliberately truncated JSON file.
    (tmp_path / "new" / "cut.json").write_text("[{")
    warehouse = warehouse_over()
    changes_df = export.compare_editions(
        warehouse, f"{tmp_path}/old", f"{tmp_path}/new", RUN_TIME
    )
    expected = [
        ("moved", "changed", 1, 2),
        ("gone", "withdrawn", 1, 0),
        ("fresh", "added", 0, 1),
    ]
    assert_rows_equal(
        changes_df, [(date(2025, 7, 1), None, 1, *row) for row in expected]
    )
    assert_rows_equal(
        warehouse.read("edition_rejects").drop("document"),
        [
            ("old", "output.json", "bad_lot_number"),
            ("new", "output.json", "bad_date"),
            ("new", "cut.json", "not_an_array"),
        ],
    )
