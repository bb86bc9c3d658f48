"""Valuation of decoded vehicles using stored market prices."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, struct, when

from lotflow.functions.attributes import SENTINEL
from lotflow.functions.text import parse_four_digit_year, full_match
from lotflow.operators.heavy_groups import HeavyGroups
from lotflow.operators.joins import distinct_keys, lookup_join
from lotflow.operators.quantiles import exact_quantiles
from lotflow.operators.unions import union_merge_schemas
from lotflow.schemas import PRICE_KEY


def keys_with_model_year(decoded: DataFrame, price_aggregates: DataFrame) -> DataFrame:
    """Return all priced or fully decoded vehicle keys that have a four-digit year.

    `year_number` is the parsed year, and `median_price` is null for a key that was never priced.
    """
    identified = decoded.filter((col("make") != SENTINEL) & (col("model") != SENTINEL))
    decoded_keys = identified.select("make", "model", col("model_year").alias("year"))
    return (
        union_merge_schemas(
            [decoded_keys, price_aggregates.select(*PRICE_KEY, "median_price")]
        )
        .groupBy(*PRICE_KEY)
        .agg(F.max("median_price").alias("median_price"))
        .withColumn("year_number", parse_four_digit_year(col("year")))
        .dropna(subset="year_number")
    )


def nearest_year_prices(decoded: DataFrame, price_aggregates: DataFrame) -> DataFrame:
    """Impute missing prices from the model's nearest priced year; ties go to the earlier year."""
    year = col("year_number")
    is_priced = col("median_price").isNotNull()
    priced_year = when(is_priced, struct(year, "year", "median_price"))
    # A model has at most one row per four-digit year, which bounds the window partition size.
    model_window = Window.partitionBy("make", "model")
    earlier = last(priced_year, ignorenulls=True).over(model_window.orderBy(year))
    later = last(priced_year, ignorenulls=True).over(model_window.orderBy(year.desc()))
    later_is_nearer = later["year_number"] - year < year - earlier["year_number"]
    nearest = when(earlier.isNull() | later_is_nearer, later).otherwise(earlier)
    return (
        keys_with_model_year(decoded, price_aggregates)
        .withColumn("donor", nearest)
        .filter(~is_priced)
        .select(
            *PRICE_KEY,
            col("donor.year").alias("donor_year"),
            (col("donor.year_number") - year).alias("year_gap"),
            "donor.median_price",
        )
    )


def value_retention(
    decoded: DataFrame, price_aggregates: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the median ratio of market price to base price per make and vehicle age."""
    raw_price = col("base_price")
    base_price = when(full_match(raw_price, r"[0-9]{1,12}(\.[0-9]+)?"), raw_price).cast(
        "double"
    )
    age = run_time.year - parse_four_digit_year(col("year"))
    valid = (
        decoded.withColumnRenamed("model_year", "year")
        .withColumns({"age": age, "new_price": base_price})
        .filter(col("age").isNotNull() & (col("new_price") > 0))
    )
    vehicles = distinct_keys(valid, "vin", *PRICE_KEY, "age", "new_price")
    priced = lookup_join(vehicles, price_aggregates, PRICE_KEY, "inner")
    retentions = priced.withColumn("retention", col("median_price") / col("new_price"))
    keys = ["make", "age"]
    medians = exact_quantiles(
        retentions,
        keys,
        "retention",
        {"median_retention": 0.5},
        HeavyGroups.find(valid, keys),
    )
    return medians.withColumnRenamed("count", "vehicles")
