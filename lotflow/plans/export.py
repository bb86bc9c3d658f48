"""Export the catalog of upcoming auctions as JSON, and import or diff exported versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lotflow.catalog import documents
from lotflow.catalog.editions import diff_catalog_versions
from lotflow.catalog.indented import render_array_chunks
from lotflow.catalog.listing import build_catalog_rows
from lotflow.clock import run_tag
from lotflow.operators.unions import union_all
from lotflow.plans.decode import decode_vehicles
from lotflow.sources import exports, filesystem
from lotflow.sources.scratch import materialize, scratch_scope
from lotflow.sources.single_file import write_single_file
from lotflow.sources.warehouse import Warehouse

ARRAY_FILE = "output.json"


@scratch_scope()
def export_catalog(
    warehouse: Warehouse,
    export_dir: str,
    run_time: datetime,
    lots_per_page: int | None = None,
) -> str:
    """Replace the published catalog and return its output directory.

    Each auction is written as one document, or paginated if `lots_per_page` is given.
    """
    rows = build_catalog_rows(
        warehouse.staged_from(run_time.date()), warehouse.read("decoded"), run_time
    )
    if lots_per_page is None:
        json_docs = documents.group_to_columnar(rows)
    else:
        json_docs = documents.group_to_pages(rows, lots_per_page)
    return exports.export_json(json_docs, export_dir, run_tag(run_time))


@scratch_scope()
def export_catalog_array(
    warehouse: Warehouse, export_dir: str, run_time: datetime
) -> str:
    """Overwrite the single-file, indented JSON array of upcoming auctions and return its path."""
    rows = build_catalog_rows(
        warehouse.staged_from(run_time.date()), warehouse.read("decoded"), run_time
    )
    path = filesystem.join(export_dir, ARRAY_FILE)
    write_single_file(render_array_chunks(rows), path)
    return path


def decode_and_export(
    warehouse: Warehouse,
    export_dir: str,
    run_time: datetime,
    lots_per_page: int | None = None,
) -> str:
    """Decode new VINs before exporting so that no staged lot is omitted."""
    decode_vehicles(warehouse, run_time)
    return export_catalog(warehouse, export_dir, run_time, lots_per_page)


def import_catalog(warehouse: Warehouse, folder: str, run_time: datetime) -> DataFrame:
    """Read one row per lot from a directory of catalog files, or from its latest export.

    Malformed or misaligned documents are quarantined in `rejected_documents`, which is overwritten.
    """
    input_dir = exports.find_published_folder(warehouse.spark, folder) or folder
    parsed = documents.parse_documents(
        exports.read_document_texts(warehouse.spark, input_dir)
    )
    return _quarantine_rejects(warehouse, _flatten_documents(parsed), run_time).drop(
        "file"
    )


def import_catalog_arrays(
    warehouse: Warehouse, folder: str, run_time: datetime
) -> DataFrame:
    """Read one row per lot from a directory of files that each contain a JSON array of auctions.

    Each lot includes its `file_name` and its auction's `document_no` within that file. Invalid
    documents and non-array files are quarantined in `rejected_documents`; others are unaffected.
    """
    rows = _read_arrays(warehouse.spark, folder)
    lots = _quarantine_rejects(warehouse, rows, run_time).withColumnRenamed(
        "file", "file_name"
    )
    return lots.select(
        "file_name", "document_no", *lots.drop("file_name", "document_no").columns
    )


def compare_editions(
    warehouse: Warehouse, old_folder: str, new_folder: str, run_time: datetime
) -> DataFrame:
    """Compare two directories of JSON array files using `diff_catalog_versions`.

    Invalid files and documents are excluded from the diff and overwrite `edition_rejects`.
    """
    folders = {"old": old_folder, "new": new_folder}
    catalog_versions = [
        _read_arrays(warehouse.spark, folder).withColumn("edition", lit(name))
        for name, folder in folders.items()
    ]
    rejects = union_all(catalog_versions).dropna(subset="reason")
    warehouse.table("edition_rejects").replace(rejects, run_tag(run_time))
    return diff_catalog_versions(*(df.dropna(subset="slot") for df in catalog_versions))


def _read_arrays(spark: SparkSession, folder: str) -> DataFrame:
    json_docs = documents.explode_json_arrays(exports.read_whole_files(spark, folder))
    reason = when(col("document_no").isNull(), "not_an_array").otherwise(col("reason"))
    return _flatten_documents(
        documents.parse_documents(json_docs).withColumn("reason", reason)
    )


def _flatten_documents(parsed: DataFrame) -> DataFrame:
    """Materialize one row per lot (with a `slot`) and per invalid document (with a `reason`)."""
    passthrough_cols = parsed.drop("global", "records").columns
    return materialize(documents.flatten_documents(parsed, *passthrough_cols))


def _quarantine_rejects(
    warehouse: Warehouse, rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Write invalid documents to `rejected_documents` and return the lots of the valid ones."""
    warehouse.table("rejected_documents").replace(
        rows.dropna(subset="reason"), run_tag(run_time)
    )
    return rows.dropna(subset="slot").drop("document", "reason")
