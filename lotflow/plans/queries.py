"""Dry runs of the batch jobs.

Each function runs the real job against a working copy of its source and returns the output. The
source itself is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotflow.catalog.documents import extract_document_metadata, number_documents
from lotflow.catalog.volume import estimate_distinct_vehicles
from lotflow.clock import DEFAULT_RUN_TIME
from lotflow.plans import daily, decode, export, ingest, maintenance, reading
from lotflow.sources.exports import read_document_texts
from lotflow.sources.pdf import PdfReader, read_plain_pdf
from lotflow.sources.single_file import read_lines
from lotflow.sources.warehouse import Source, Warehouse, scan_table, create_working_copy

_EXPORT_FOLDER = "catalog"


def read_pending_notices(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    reader: PdfReader = read_plain_pdf,
) -> DataFrame:
    """Parse the pending downloaded notices and return a summary of each."""
    return reading.read_pending_notices(
        create_working_copy(spark, source), run_time, reader
    )


def ingest_notices(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Ingest new notices and return the newly staged lots."""
    return ingest.ingest_notices(create_working_copy(spark, source), run_time).lots


def ingest_ledger(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Ingest new notices and return the ledger row recorded for each."""
    return ingest.ingest_notices(
        create_working_copy(spark, source), run_time
    ).ledger_rows


def retry_failed_notices(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Retry notices that have never loaded and return the outcome of each."""
    return ingest.retry_failed_notices(create_working_copy(spark, source), run_time)


def reload_amended_notices(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Reload amended notices and return all staged lots."""
    return ingest.reload_amended_notices(create_working_copy(spark, source), run_time)


def decode_vehicles(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Decode new VINs and return the rows added to the `decoded` table."""
    return decode.decode_vehicles(create_working_copy(spark, source), run_time).vehicles


def audit_dropped_attributes(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Decode new VINs and return the dropped values written to the audit table."""
    return decode.decode_vehicles(create_working_copy(spark, source), run_time).dropped


def decode_evolving_schema(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Decode with schema evolution (a column per new variable) and profile the resulting table."""
    warehouse = create_working_copy(spark, source)
    decode.decode_vehicles(warehouse, run_time, add_columns=True)
    return decode.profile_decoded(warehouse)


def decode_all_variables(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Decode with all extra variables stored in one VARIANT column and profile the result."""
    warehouse = create_working_copy(spark, source)
    decode.decode_vehicles(warehouse, run_time, keep_variables=True)
    return decode.profile_decoded(warehouse)


def redecode_changes(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Re-decode the stored VINs and return the changed values."""
    return decode.redecode(create_working_copy(spark, source), run_time)


def export_catalog(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Export the catalog and return the JSON document for each upcoming auction."""
    warehouse = create_working_copy(spark, source)
    folder = export.export_catalog(warehouse, warehouse.path(_EXPORT_FOLDER), run_time)
    return number_documents(read_document_texts(spark, folder))


def export_catalog_pages(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    lots_per_page: int = 50,
) -> DataFrame:
    """Export the catalog in pages small enough for a browser and return the page documents."""
    warehouse = create_working_copy(spark, source)
    export_dir = warehouse.path(_EXPORT_FOLDER)
    folder = export.export_catalog(warehouse, export_dir, run_time, lots_per_page)
    return extract_document_metadata(read_document_texts(spark, folder), paged=True)


def export_catalog_array(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Export the catalog as one indented JSON array and return the file's numbered lines."""
    warehouse = create_working_copy(spark, source)
    path = export.export_catalog_array(
        warehouse, warehouse.path(_EXPORT_FOLDER), run_time
    )
    return read_lines(spark, path)


def decode_and_export(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Decode new VINs, export the catalog and return its documents."""
    warehouse = create_working_copy(spark, source)
    folder = export.decode_and_export(
        warehouse, warehouse.path(_EXPORT_FOLDER), run_time
    )
    return number_documents(read_document_texts(spark, folder))


def daily_run(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Ingest, decode, export and refresh prices, then return a report on each upcoming auction."""
    warehouse = create_working_copy(spark, source)
    return daily.daily_run(warehouse, warehouse.path(_EXPORT_FOLDER), run_time)


def daily_run_log(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the daily pipeline and return each stage's input, output and rejected row counts."""
    warehouse = create_working_copy(spark, source)
    daily.daily_run(warehouse, warehouse.path(_EXPORT_FOLDER), run_time)
    return warehouse.read("run_log")


def compact_staging(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Deduplicate the staged lots and return the compacted table."""
    return maintenance.compact_staging(create_working_copy(spark, source), run_time)


def approx_distinct_vehicles(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Store a sketch per month and borough, and estimate distinct vehicles from the sketches."""
    warehouse = create_working_copy(spark, source)
    return estimate_distinct_vehicles(
        maintenance.store_vehicle_sketches(warehouse, run_time)
    )
