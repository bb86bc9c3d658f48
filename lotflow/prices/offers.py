"""Price guides, outliers and bargains computed from the stored offers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, when, zeroifnull

from lotflow.functions.listings import is_plausible_offer
from lotflow.functions.numbers import band_start, meets_fraction
from lotflow.operators.clipping import sigma_clip
from lotflow.operators.heavy_groups import HeavyGroups
from lotflow.operators.joins import lookup_join
from lotflow.operators.quantiles import exact_quantiles
from lotflow.schemas import OFFER_KEY, PRICE_KEY
from lotflow.sources.scratch import materialize

_QUARTILES = {"low_price": 0.25, "median_price": 0.5, "high_price": 0.75}
_FRONTIER_BAND_MILES = 10_000


def price_by_mileage_band(observations: DataFrame, width: int = 25_000) -> DataFrame:
    """Compute exact price quartiles per vehicle key and mileage band."""
    banded = observations.withColumn("band_start", band_start(col("mileage"), width))
    quartiles = exact_quantiles(banded, [*PRICE_KEY, "band_start"], "price", _QUARTILES)
    return quartiles.withColumnRenamed("count", "offers")


def price_outliers(
    observations: DataFrame, deviations: int = 5, min_offers: int = 8
) -> DataFrame:
    """Return offers more than `deviations` median absolute deviations from their key's median."""
    offers = observations.select(*OFFER_KEY)
    heavy = HeavyGroups.find(offers, PRICE_KEY)
    medians = exact_quantiles(offers, PRICE_KEY, "price", {"median_price": 0.5}, heavy)
    eligible = materialize(medians.filter(col("count") >= min_offers).drop("count"))

    diff = col("price") - col("median_price")
    scored = lookup_join(offers, eligible, PRICE_KEY, "inner").withColumn(
        "distance", F.abs(diff)
    )
    mads = exact_quantiles(
        scored, PRICE_KEY, "distance", {"median_deviation": 0.5}, heavy
    )
    nonzero_mads = mads.filter(col("median_deviation") > 0).drop("count")
    return (
        lookup_join(
            offers, eligible.join(nonzero_mads, list(PRICE_KEY)), PRICE_KEY, "inner"
        )
        .filter(F.abs(diff) > deviations * col("median_deviation"))
        .withColumn("side", when(diff < 0, "low").otherwise("high"))
    )


def clipped_price_stats(observations: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each key's price range and mean after iterative sigma clipping."""
    renames = {
        "cuts": "rounds",
        "low": "min_price",
        "high": "max_price",
        "mean": "mean_price",
    }
    return sigma_clip(observations, PRICE_KEY, "price", sigmas).withColumnsRenamed(
        renames
    )


def best_offers_frontier(observations: DataFrame) -> DataFrame:
    """Return each key's Pareto frontier of plausible offers by price and mileage.

    Most offers are no cheaper than the minimum of a lower mileage band and are pruned early.
    The rest are compared within their band, so no window spans more than one band's mileages.
    """

    def min_preceding_price(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*PRICE_KEY, *partition_cols).orderBy(order_col)
        return F.min("price").over(window.rowsBetween(Window.unboundedPreceding, -1))

    not_dominated = col("rival").isNull() | (col("price") < col("rival"))
    band = band_start(col("mileage"), _FRONTIER_BAND_MILES)
    offers = observations.filter(is_plausible_offer()).withColumn("band", band)
    lower_band_minimums = (
        offers.groupBy(*PRICE_KEY, "band")
        .agg(F.min("price").alias("price"))
        .select(*PRICE_KEY, "band", min_preceding_price("band").alias("rival"))
    )
    return (
        lookup_join(offers, lower_band_minimums, [*PRICE_KEY, "band"], "inner")
        .filter(not_dominated)
        .groupBy(*PRICE_KEY, "band", "mileage")
        .agg(F.min("price").alias("price"))
        .withColumn("rival", min_preceding_price("mileage", "band"))
        .filter(not_dominated)
        .select(*OFFER_KEY)
    )


def comparable_offer_bargains(
    observations: DataFrame,
    radius: int = 10_000,
    min_comparables: int = 5,
    share_of_mean: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Return plausible offers far cheaper than others of their key within `radius` in mileage."""
    offers = observations.filter(is_plausible_offer()).select(*OFFER_KEY)
    num_comparables = col("offers") - 1

    def is_bargain(price: Column) -> Column:
        is_cheap = ~meets_fraction(
            price * num_comparables, share_of_mean, col("total") - price
        )
        return (num_comparables >= min_comparables) & is_cheap

    # Only the few mileages whose cheapest offer is a bargain need an offer-level check.
    candidates = _totals_in_mileage_range(offers, radius).filter(
        is_bargain(col("cheapest"))
    )
    mean_price = (col("total") - col("price")) / num_comparables
    return (
        lookup_join(offers, candidates, [*PRICE_KEY, "mileage"], "inner")
        .filter(is_bargain(col("price")))
        .select(
            *OFFER_KEY,
            num_comparables.alias("comparables"),
            mean_price.alias("mean_price"),
        )
    )


def _totals_in_mileage_range(offers: DataFrame, radius: int) -> DataFrame:
    """Compute the count (`offers`) and price sum (`total`) within `radius` per key and mileage.

    `cheapest` is the minimum price at that exact mileage. Each total is the difference of two
    running sums, which avoids a self-join. The sums are partitioned by mileage bucket, and each
    bucket is padded by `radius` miles on both sides.
    """
    width = 4 * radius + 1
    mileage = col("mileage")
    buckets = sequence(
        floor((mileage - radius) / width), floor((mileage + radius) / width)
    )
    window = Window.partitionBy(*PRICE_KEY, "stretch").orderBy(mileage)

    def sum_in_range(name: str) -> Column:
        upper_sum = F.sum(name).over(
            window.rangeBetween(Window.unboundedPreceding, radius)
        )
        lower_sum = F.sum(name).over(
            window.rangeBetween(Window.unboundedPreceding, -radius - 1)
        )
        return upper_sum - zeroifnull(lower_sum)

    return (
        offers.groupBy(*PRICE_KEY, mileage)
        .agg(
            count("*").alias("offers"),
            F.sum("price").alias("total"),
            F.min("price").alias("cheapest"),
        )
        .withColumn("stretch", explode(buckets))
        .withColumns({name: sum_in_range(name) for name in ("offers", "total")})
        .filter(col("stretch") == floor(mileage / width))
        .drop("stretch")
    )
