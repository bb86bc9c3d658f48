"""Built-in queries for market prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotflow.clock import DEFAULT_RUN_TIME
from lotflow.prices import offers, scrapes, trends, valuation
from lotflow.sources.warehouse import Source, scan_table, scan_tables


def scrape_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute price and mileage statistics for each scrape."""
    return scrapes.scrape_stats(scan_table(spark, source, "listing_fields"))


def pair_price_mileage(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each scrape's prices and mileages into offers by position."""
    return scrapes.pair_price_mileage(scan_table(spark, source, "listing_fields"))


def scrape_health(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily data quality metrics for the scraper."""
    return scrapes.scrape_health(scan_table(spark, source, "listing_fields"))


def monthly_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly median asking price for each vehicle key."""
    return trends.monthly_price_trend(scan_table(spark, source, "listing_fields"))


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate asking price quantiles per make and year."""
    return trends.approx_price_quantiles(scan_table(spark, source, "listing_fields"))


def offer_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Count offers added, retained, removed or reduced in price between consecutive scrapes."""
    return trends.offer_turnover(scan_table(spark, source, "listing_fields"))


def price_by_mileage_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute price quartiles per vehicle key and 25,000-mile band."""
    return offers.price_by_mileage_band(scan_table(spark, source, "price_observations"))


def price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find outliers in the stored prices, such as fake prices or typos."""
    return offers.price_outliers(scan_table(spark, source, "price_observations"))


def clipped_price_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each vehicle key's price range after removing outliers by sigma clipping."""
    return offers.clipped_price_stats(scan_table(spark, source, "price_observations"))


def best_offers_frontier(spark: SparkSession, source: Source) -> DataFrame:
    """List the offers on the Pareto frontier of price and mileage."""
    return offers.best_offers_frontier(scan_table(spark, source, "price_observations"))


def comparable_offer_bargains(spark: SparkSession, source: Source) -> DataFrame:
    """Find the offers that are much cheaper than others at a similar mileage."""
    return offers.comparable_offer_bargains(
        scan_table(spark, source, "price_observations")
    )


def nearest_year_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Impute a price for each unpriced vehicle key from its model's nearest priced year."""
    tables = scan_tables(spark, source, "decoded", "price_aggregates")
    return valuation.nearest_year_prices(*tables)


def value_retention(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the share of the base price retained, by make and vehicle age."""
    tables = scan_tables(spark, source, "decoded", "price_aggregates")
    return valuation.value_retention(*tables, run_time)
