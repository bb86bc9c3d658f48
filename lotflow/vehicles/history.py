"""Vehicle history: auction relistings and shared licence plates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    regexp_replace,
    row_number,
    upper,
    when,
)

from lotflow.functions.vins import is_valid_vin
from lotflow.operators.components import group_by_shared_tokens
from lotflow.operators.joins import distinct_keys, lookup_join
from lotflow.sources.scratch import materialize

EPISODE_GAP_DAYS = 60


def filter_valid_vin_lots(staging: DataFrame) -> DataFrame:
    """Keep the lots with a valid VIN, since placeholders and typos do not identify a vehicle."""
    return staging.filter(is_valid_vin(col("vin")))


def over_vin_date_window(expr: Column) -> Column:
    """Apply a window function partitioned by VIN and ordered by auction date.

    The input should have one row per VIN and date, so the number of dates bounds the window size.
    """
    return expr.over(Window.partitionBy("vin").orderBy("auction_date"))


def relisting_history(staging: DataFrame) -> DataFrame:
    """Return one row per appearance for vehicles listed on multiple auction dates."""
    appearances = (
        filter_valid_vin_lots(staging)
        .groupBy("vin", "auction_date")
        .agg(count_distinct("url").alias("notices"))
    )
    return (
        appearances.select(
            "vin",
            "auction_date",
            over_vin_date_window(row_number()).alias("appearance_no"),
            count("*").over(Window.partitionBy("vin")).cast("int").alias("appearances"),
            "notices",
            over_vin_date_window(lag("auction_date")).alias("previous_date"),
        )
        .filter(col("appearances") > 1)
        .withColumn("gap_days", datediff("auction_date", "previous_date"))
    )


def relisting_episodes(
    appearances: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize distinct (`vin`, `auction_date`) rows into episodes at gaps over `gap_days`."""
    is_after_gap = (
        datediff("auction_date", over_vin_date_window(lag("auction_date"))) > gap_days
    )
    return (
        appearances.withColumn("after_gap", is_after_gap)
        .withColumn("episode", over_vin_date_window(count_if("after_gap")))
        .groupBy("vin", "episode")
        .agg(
            F.min("auction_date").alias("first_date"),
            F.max("auction_date").alias("last_date"),
            count("*").alias("appearances"),
        )
        .drop("episode")
    )


def group_vins_by_plate(staging: DataFrame) -> DataFrame:
    """Assign each valid VIN to its connected component of VINs linked by shared plates."""
    state, number = (
        upper(regexp_replace(name, "[^A-Za-z0-9]", ""))
        for name in ("state", "license_plate")
    )
    # A value with no digits is a remark such as NO PLATE, or a make misparsed as the plate.
    plate = when((state != "") & number.rlike("[0-9]"), concat_ws(" ", state, number))
    vin_plates = materialize(
        filter_valid_vin_lots(staging).select("vin", plate.alias("plate")).distinct()
    )
    components = group_by_shared_tokens(
        vin_plates.dropna(), "vin", "plate"
    ).withColumnRenamed("root", "group_vin")
    group_sizes = components.groupBy("group_vin").agg(
        (count("*") + 1).alias("group_size")
    )
    members = distinct_keys(vin_plates, "vin").join(components, "vin", "left")
    grouped = members.withColumn("group_vin", coalesce("group_vin", "vin"))
    return lookup_join(grouped, group_sizes, "group_vin").fillna({"group_size": 1})
