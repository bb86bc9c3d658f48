"""Predefined vehicle queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotflow.clock import DEFAULT_RUN_TIME
from lotflow.sources.warehouse import Source, scan_table, scan_tables
from lotflow.vehicles import (
    column_types,
    columns,
    decoding,
    history,
    lienholders,
    quality,
)


def undecoded_vins(spark: SparkSession, source: Source) -> DataFrame:
    """List the staged VINs that have not been decoded yet."""
    return decoding.find_undecoded_vins(
        *scan_tables(spark, source, "staging", "decoded")
    )


def detect_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List the decoder variables that the next decode would drop because they have no column."""
    vin_attributes = scan_table(spark, source, "vin_attributes")
    pending_attributes = decoding.lookup_vin_attributes(
        undecoded_vins(spark, source), vin_attributes
    )
    return decoding.detect_schema_drift(pending_attributes)


def suggest_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a column type per decoder variable and count the values it would send to audit."""
    deduplicated = decoding.deduplicate_attributes(
        scan_table(spark, source, "vin_attributes")
    )
    return column_types.suggest_column_types(deduplicated)


def attribute_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the coverage of each decoded attribute by make."""
    return columns.attribute_coverage(scan_table(spark, source, "decoded"))


def validate_vins(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the length, characters and check digit of each staged VIN."""
    return quality.validate_vins(scan_table(spark, source, "staging"))


def vin_typo_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest valid VINs as corrections for mistyped ones."""
    return quality.vin_typo_candidates(scan_table(spark, source, "staging"))


def notice_decoder_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find lots whose printed year or make does not match their decoded VIN."""
    return quality.notice_decoder_mismatches(
        *scan_tables(spark, source, "staging", "decoded")
    )


def relisting_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the appearances of vehicles that were auctioned more than once."""
    return history.relisting_history(scan_table(spark, source, "staging"))


def vehicle_plate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group vehicles linked by transferred or cloned licence plates."""
    return history.group_vins_by_plate(scan_table(spark, source, "staging"))


def lienholder_exposure(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate the count and market value of auctioned vehicles per lienholder."""
    tables = scan_tables(spark, source, "staging", "decoded", "price_aggregates")
    return lienholders.compute_exposure(*tables, run_time)


def lienholder_periods(spark: SparkSession, source: Source) -> DataFrame:
    """List each vehicle's lienholders with their validity periods."""
    return lienholders.build_lien_periods(scan_table(spark, source, "staging"))


def lienholder_name_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Map misspelled lienholder names to their most common spelling."""
    return lienholders.cluster_similar_names(scan_table(spark, source, "staging"))


def approx_frequent_lienholders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lot counts for lienholders that hold at least one percent of all liens."""
    return lienholders.estimate_frequent_lienholders(
        scan_table(spark, source, "staging")
    )
