"""Join upcoming lots to their decoded vehicle attributes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from lotflow.clock import is_upcoming
from lotflow.functions.attributes import sentinel_to_null
from lotflow.operators.joins import lookup_join, spread_join
from lotflow.operators.ordering import with_row_number
from lotflow.schemas import ATTRIBUTES, AUCTION_KEY

LOT_COLUMNS = (
    "lot_number",
    "auction_date",
    "state",
    "lienholder_name",
    "borough",
    "location_order",
    "vin",
)
FACETS = ("make", "model_year", "body_class", "drive_type", "fuel_type", "transmission")


def filter_upcoming_lots(staging: DataFrame, run_time: datetime) -> DataFrame:
    """Return lots with an auction date on or after the run date."""
    return staging.filter(is_upcoming(run_time))


def _select_display_attributes(decoded: DataFrame) -> DataFrame:
    display_cols = [sentinel_to_null(col(name)).alias(name) for name in ATTRIBUTES]
    return decoded.select("vin", *display_cols)


def build_catalog_rows(
    staging: DataFrame, decoded: DataFrame, run_time: datetime
) -> DataFrame:
    """Inner join upcoming lots to decoded rows on VIN, dropping undecoded lots.

    `copy_id` distinguishes duplicate rows so that a range sort can spread even heavily duplicated
    rows across tasks. It is derived from row positions in the input scans, so it is stable across
    task retries.
    """
    lots = filter_upcoming_lots(staging, run_time).select(*LOT_COLUMNS)
    lots_with_id = lots.withColumn("lot_id", monotonically_increasing_id())
    vehicles = _select_display_attributes(decoded).withColumn(
        "vehicle_id", monotonically_increasing_id()
    )
    copy_id = xxhash64("lot_id", "vehicle_id").alias("copy_id")
    return spread_join(lots_with_id, vehicles, "vin").select(
        *LOT_COLUMNS, *ATTRIBUTES, copy_id
    )


def auction_sort_keys() -> list[Column]:
    """Return the sort keys for published auctions."""
    return [asc_nulls_last(name) for name in AUCTION_KEY]


def catalog_sort_keys() -> list[Column]:
    """Return the sort keys for publishing the output of `build_catalog_rows`."""
    tiebreakers = map(asc, ["vin", "state", "lienholder_name", "copy_id"])
    return [*auction_sort_keys(), asc_nulls_last("lot_number"), *tiebreakers]


def add_catalog_position(catalog_rows: DataFrame) -> DataFrame:
    """Add a 1-based catalog `position` to the output of `build_catalog_rows`."""
    numbered = with_row_number(catalog_rows, catalog_sort_keys(), "position")
    return numbered.select("position", *LOT_COLUMNS, *ATTRIBUTES)


def catalog_facets(
    staging: DataFrame, decoded: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute lot count, vehicle count and share of lots per borough, facet and value.

    Duplicate rows fan out in the catalog join; here both sides are pre-aggregated and their counts
    are multiplied instead.
    """
    lots = filter_upcoming_lots(staging, run_time).groupBy("borough", "vin")
    vehicles = (
        _select_display_attributes(decoded)
        .groupBy("vin", *FACETS)
        .agg(count("*").alias("copies"))
    )
    counts = (
        lookup_join(lots.agg(count("*").alias("listed")), vehicles, "vin", "inner")
        .withColumn("lots", col("listed") * col("copies"))
        .unpivot(["borough", "lots"], list(FACETS), "facet", "value")
        .groupBy("borough", "facet", "value")
        .agg(F.sum("lots").alias("lots"), count("*").alias("vehicles"))
    )
    totals = counts.groupBy("borough", "facet").agg(F.sum("lots").alias("total"))
    with_totals = lookup_join(counts, totals, ["borough", "facet"], match_nulls=True)
    return with_totals.withColumn("share", col("lots") / col("total")).drop("total")
