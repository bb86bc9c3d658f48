"""Dry runs of the streaming jobs.

Each function runs a stream over the files currently in its source, writes to a working copy and
returns the resulting table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from lotflow.catalog.documents import extract_document_metadata
from lotflow.clock import DEFAULT_RUN_TIME
from lotflow.operators.joins import lookup_join
from lotflow.plans.ingest import reload_amended_notices
from lotflow.schemas import AUCTION_KEY, TEXT, build_schema
from lotflow.sources.exports import find_published_folder, read_document_texts
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.warehouse import Source, create_working_copy
from lotflow.streaming import lots, notices, prices


def stream_new_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the index pages and return the notice download queue."""
    warehouse = create_working_copy(spark, source)
    notices.queue_new_urls(warehouse).awaitTermination()
    return warehouse.read("download_queue")


def stream_ingest_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the download responses and return the newly staged lots."""
    warehouse = create_working_copy(spark, source)
    notices.ingest_responses(warehouse).awaitTermination()
    return warehouse.table("staging").changes()


def stream_ledger_health(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the ledger and return the failure rate for each seven-day window."""
    warehouse = create_working_copy(spark, source)
    notices.watch_ledger_health(warehouse).awaitTermination()
    return warehouse.read("ledger_health")


def stream_decode_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the staged lots and return the newly decoded vehicles."""
    warehouse = create_working_copy(spark, source)
    lots.decode_staged_lots(warehouse).awaitTermination()
    return warehouse.table("decoded").changes()


def stream_catalog_export(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the staged lots and return the documents of the latest published catalog."""
    warehouse = create_working_copy(spark, source)
    export_dir = warehouse.path("catalog")
    lots.publish_catalog(warehouse, export_dir, run_time).awaitTermination()
    return _read_published_catalog(spark, export_dir)


def stream_catalog_corrections(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the decode-and-publish stream and reload amended notices while it is active.

    Returns the final published documents, with a `revised` flag for those the reload changed.
    """
    warehouse = create_working_copy(spark, source)
    export_dir = warehouse.path("catalog")
    query = lots.publish_catalog(
        warehouse, export_dir, run_time, "200 milliseconds", decode=True
    )
    try:
        query.processAllAvailable()
        initial_catalog = _read_published_catalog(spark, export_dir)
        reload_amended_notices(warehouse, run_time)
        query.processAllAvailable()
    finally:
        query.stop()
    digest = sha2("document", 256)
    initial_digests = initial_catalog.select(*AUCTION_KEY, digest.alias("earlier"))
    joined = lookup_join(
        _read_published_catalog(spark, export_dir),
        initial_digests,
        AUCTION_KEY,
        match_nulls=True,
    )
    return joined.withColumn("revised", ~digest.eqNullSafe(col("earlier"))).drop(
        "earlier"
    )


def _read_published_catalog(spark: SparkSession, export_dir: str) -> DataFrame:
    if folder := find_published_folder(spark, export_dir):
        return extract_document_metadata(read_document_texts(spark, folder))
    return extract_document_metadata(
        create_literal_df(spark, [], build_schema(document=TEXT))
    )


def stream_relisting_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the staged lots and return each vehicle's relisting episodes."""
    warehouse = create_working_copy(spark, source)
    lots.track_relisting_episodes(warehouse).awaitTermination()
    return warehouse.read("relisting_episodes")


def stream_price_aggregates(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the listing pages and return the updated price aggregates table."""
    warehouse = create_working_copy(spark, source)
    prices.update_price_aggregates(warehouse).awaitTermination()
    return warehouse.read("price_aggregates")


def stream_price_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the scraped listing fields and return the updated price observations table."""
    warehouse = create_working_copy(spark, source)
    prices.update_price_observations(warehouse).awaitTermination()
    return warehouse.read("price_observations")
