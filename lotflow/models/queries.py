"""Query entry points for model fitting and backtesting."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotflow.models import (
    mileage_curves,
    price_index,
    relisting,
    segments,
    valuation,
    vin_attributes,
    volume_forecast,
)
from lotflow.sources.scratch import create_scratch_folder
from lotflow.sources.warehouse import Source, scan_table, scan_tables


def mileage_price_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the zero-mileage price and depreciation per mile for each vehicle key."""
    return mileage_curves.fit_price_on_mileage(
        scan_table(spark, source, "price_observations")
    )


def monotone_price_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a non-increasing price curve over 10,000-mile buckets for each vehicle key."""
    return mileage_curves.fit_monotone_price_curve(
        scan_table(spark, source, "price_observations")
    )


def market_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a monthly used-car price index, adjusted for vehicle mix."""
    return price_index.market_price_index(scan_table(spark, source, "listing_fields"))


def predict_offer_price(
    spark: SparkSession,
    source: Source,
    split_time: datetime = datetime(2025, 4, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a valuation model on offers before `split_time`, then score the later ones."""
    observations = scan_table(spark, source, "price_observations")
    return valuation.backtest_offer_model(
        observations, split_time, model_dir or create_scratch_folder(spark)
    )


def estimate_unpriced_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate prices for unpriced vehicle keys and for a holdout set."""
    tables = scan_tables(spark, source, "decoded", "price_aggregates")
    return valuation.estimate_unpriced_vehicles(*tables)


def predict_vin_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Predict make and body class from the VIN, for missing values and a holdout set."""
    return vin_attributes.predict_vin_attributes(scan_table(spark, source, "decoded"))


def predict_relisting(
    spark: SparkSession,
    source: Source,
    train_before: date = date(2024, 7, 1),
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2025, 3, 17),
) -> DataFrame:
    """Return each auctioned vehicle's 90-day relisting probability and the actual outcome."""
    tables = scan_tables(spark, source, "staging", "decoded")
    return relisting.predict_relisting(*tables, train_before, start_date, end_date)


def market_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the priced vehicle keys into eight segments by price, mileage and year."""
    return segments.market_segments(scan_table(spark, source, "price_aggregates"))


def forecast_auction_volume(
    spark: SparkSession, source: Source, first_monday: date = date(2025, 3, 24)
) -> DataFrame:
    """Forecast twelve weeks of lot counts per borough, alongside the actual counts."""
    staging = scan_table(spark, source, "staging")
    return volume_forecast.forecast_auction_volume(staging, first_monday)
