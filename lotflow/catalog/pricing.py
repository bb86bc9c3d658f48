"""Enrich auction lots with used-car market prices."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, to_date, when

from lotflow.catalog.listing import filter_upcoming_lots
from lotflow.clock import is_stale
from lotflow.operators.joins import distinct_keys, asof_join_before_day, lookup_join
from lotflow.prices.scrapes import price_texts, filter_priced_scrapes, scrape_stats
from lotflow.schemas import AUCTION_KEY, PRICE_KEY
from lotflow.vehicles.decoding import vehicle_keys

_DISPLAY_STATISTICS = ("min_price", "median_price", "max_price", "median_mileage")


def priced_catalog(
    staging: DataFrame,
    decoded: DataFrame,
    price_aggregates: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return each distinct upcoming lot with its stored price aggregates and `price_status`."""
    lots = distinct_keys(
        filter_upcoming_lots(staging, run_time), *AUCTION_KEY, "lot_number", "vin"
    )
    vehicles = lookup_join(
        lots, vehicle_keys(decoded).withColumn("decoded", lit(True)), "vin"
    )
    status = (
        when(col("decoded").isNull(), "undecoded")
        .when(col("median_price").isNull(), "unpriced")
        .when(is_stale(run_time), "stale")
        .otherwise("fresh")
    )
    return lookup_join(vehicles, price_aggregates, PRICE_KEY).select(
        *lots.columns, *PRICE_KEY, *_DISPLAY_STATISTICS, status.alias("price_status")
    )


def top_lots_per_auction(
    staging: DataFrame,
    decoded: DataFrame,
    price_aggregates: DataFrame,
    run_time: datetime,
    top_n: int = 5,
) -> DataFrame:
    """Return the `top_n` vehicles by median price in each upcoming auction.

    Spark applies the limit on `place` within each task before the shuffle, so only the top
    candidates of a large auction are shuffled for the final ranking.
    """
    lots = filter_upcoming_lots(staging, run_time).groupBy(*AUCTION_KEY, "vin")
    first_lots = lots.agg(F.min("lot_number").alias("lot_number"))
    vehicles = lookup_join(first_lots, vehicle_keys(decoded), "vin", "inner")
    rank_window = Window.partitionBy(*AUCTION_KEY).orderBy(desc("median_price"), "vin")
    return (
        lookup_join(vehicles, price_aggregates, PRICE_KEY, "inner")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*AUCTION_KEY, "place", "vin", "lot_number", *PRICE_KEY, "median_price")
    )


def lot_price_at_auction(
    staging: DataFrame, decoded: DataFrame, listing_fields: DataFrame
) -> DataFrame:
    """For each decoded VIN and auction date, return the latest median price before that date."""
    vin_dates = distinct_keys(staging, "vin", "auction_date")
    priced = asof_join_before_day(
        rows=lookup_join(vin_dates, vehicle_keys(decoded), "vin", "inner"),
        day="auction_date",
        events=filter_priced_scrapes(scrape_stats(price_texts(listing_fields))),
        event_day=to_date("fetched_at"),
        keys=PRICE_KEY,
        values=["fetched_at", "scrape_id", "median_price"],
    )
    return priced.select(
        "vin", "auction_date", "scrape_id", "fetched_at", "median_price"
    )
