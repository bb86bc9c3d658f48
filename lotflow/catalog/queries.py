"""Predefined catalog queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotflow.catalog import listing, pricing, volume
from lotflow.clock import DEFAULT_RUN_TIME
from lotflow.sources.warehouse import Source, scan_table, scan_tables


def upcoming_catalog(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List upcoming lots with their vehicle attributes, numbered in catalog order."""
    staging, decoded = scan_tables(spark, source, "staging", "decoded")
    return listing.add_catalog_position(
        listing.build_catalog_rows(staging, decoded, run_time)
    )


def catalog_facets(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count upcoming lots for each value of the catalog's search facets."""
    return listing.catalog_facets(
        *scan_tables(spark, source, "staging", "decoded"), run_time
    )


def priced_catalog(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Enrich each upcoming lot with stored market prices and their freshness status."""
    tables = scan_tables(spark, source, "staging", "decoded", "price_aggregates")
    return pricing.priced_catalog(*tables, run_time)


def top_lots_per_auction(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank the five most valuable vehicles in each upcoming auction."""
    tables = scan_tables(spark, source, "staging", "decoded", "price_aggregates")
    return pricing.top_lots_per_auction(*tables, run_time)


def lot_price_at_auction(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each staged vehicle's market price as of the day before its auction."""
    tables = scan_tables(spark, source, "staging", "decoded", "listing_fields")
    return pricing.lot_price_at_auction(*tables)


def auction_volume_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count auctions, notices, lots and vehicles by month and borough, with totals."""
    return volume.auction_volume_rollup(scan_table(spark, source, "staging"))
