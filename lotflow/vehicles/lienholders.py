"""Lienholder analytics for auctioned vehicles, keyed by normalized lienholder name."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from lotflow.clock import is_upcoming
from lotflow.functions.text import has_alphanumeric, normal_name
from lotflow.operators.components import group_by_shared_tokens
from lotflow.operators.edits import with_edit_keys
from lotflow.operators.joins import lookup_join
from lotflow.schemas import PRICE_KEY
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import materialize
from lotflow.vehicles.decoding import vehicle_keys
from lotflow.vehicles.history import filter_valid_vin_lots, over_vin_date_window

# Shorter names that differ in one character are more likely two lenders than a misspelling.
MIN_LINKED_NAME_LENGTH = 8

# The frequent-items sketch tracks this many names per potentially frequent name, which keeps its
# error below a tenth of the frequency threshold.
_SKETCH_SIZE_FACTOR = 50


def lienholder() -> Column:
    """Return the normalized lienholder name of a staged lot, or null if it has none."""
    return normal_name(col("lienholder_name"))


def _filter_lots_with_lien(staging: DataFrame) -> DataFrame:
    return staging.withColumn("lienholder", lienholder()).filter(
        has_alphanumeric(col("lienholder_name"))
    )


def compute_exposure(
    staging: DataFrame,
    decoded: DataFrame,
    price_aggregates: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Aggregate vehicle counts and market value per lienholder, counting each VIN once."""
    liens = _filter_lots_with_lien(staging).groupBy("lienholder", "vin")
    vehicles = liens.agg(bool_or(is_upcoming(run_time)).alias("upcoming"))
    vehicle_prices = lookup_join(
        vehicle_keys(decoded), price_aggregates, PRICE_KEY, "inner"
    )
    return (
        lookup_join(vehicles, vehicle_prices, "vin")
        .groupBy("lienholder")
        .agg(
            count("*").alias("vehicles"),
            count_if("upcoming").alias("upcoming_vehicles"),
            count("median_price").alias("priced_vehicles"),
            F.sum("median_price").alias("market_value"),
        )
    )


def build_lien_periods(staging: DataFrame) -> DataFrame:
    """Build each vehicle's SCD Type 2 history: contiguous periods with one lienholder or none."""
    by_vin_date = filter_valid_vin_lots(staging).groupBy("vin", "auction_date")
    numbered = by_vin_date.agg(F.min(lienholder()).alias("lienholder")).withColumns(
        {
            "turn": over_vin_date_window(row_number()),
            "turns": count("*").over(Window.partitionBy("vin")),
            "previous": over_vin_date_window(lag("lienholder")),
        }
    )
    is_period_start = (col("turn") == 1) | ~col("lienholder").eqNullSafe(
        col("previous")
    )
    next_start_row = coalesce(over_vin_date_window(lead("turn")), col("turns") + 1)
    return numbered.filter(is_period_start).select(
        "vin",
        col("auction_date").alias("valid_from"),
        over_vin_date_window(lead("auction_date")).alias("valid_to"),
        "lienholder",
        (next_start_row - col("turn")).alias("appearances"),
    )


def cluster_similar_names(
    staging: DataFrame, min_length: int = MIN_LINKED_NAME_LENGTH
) -> DataFrame:
    """Cluster names transitively by single edits and map each to its cluster's most common name."""
    raw_name_counts = staging.groupBy("lienholder_name").agg(count("*").alias("lots"))
    name_counts = (
        _filter_lots_with_lien(raw_name_counts)
        .groupBy("lienholder")
        .agg(F.sum("lots").alias("lots"))
    )
    name = col("lienholder")
    names = materialize(name_counts.withColumn("id", monotonically_increasing_id()))
    candidates = repartition_if_small(names).filter(length(name) >= min_length)
    edit_keys = with_edit_keys(candidates, "lienholder", "key").select("id", "key")
    members = names.join(group_by_shared_tokens(edit_keys, "id", "key"), "id", "left")
    clustered = members.select(name, "lots", coalesce("root", "id").alias("group"))
    canonical_names = clustered.groupBy("group").agg(
        F.min(struct(-col("lots"), name))["lienholder"].alias("main_name"),
        count("*").alias("group_size"),
    )
    return lookup_join(clustered, canonical_names, "group").drop("group")


def estimate_frequent_lienholders(
    staging: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the names on at least `min_share` of the lots with a lien, with approximate counts.

    A single pass builds a fixed-size sketch per task, so the name rows are never shuffled. Every
    name that reaches `min_share` is returned, and none below half of it.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(_SKETCH_SIZE_FACTOR / min_share)
    top_names = call_function(
        "approx_top_k", col("lienholder"), lit(top_k), lit(max_tracked)
    )
    summary = _filter_lots_with_lien(staging).agg(
        top_names.alias("top"), count("*").alias("total")
    )
    return (
        summary.select(inline("top").alias("lienholder", "lots"), "total")
        .filter(col("lots") >= 0.75 * min_share * col("total"))
        .drop("total")
    )
