"""Fit mileage depreciation curves for each make, model and year."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    inline,
    pandas_udf,
    regr_slope,
    sort_array,
    struct,
    when,
)

from lotflow.functions.listings import is_plausible_offer
from lotflow.functions.numbers import band_start
from lotflow.schemas import PRICE_KEY


def fit_price_on_mileage(observations_df: DataFrame, min_offers: int = 5) -> DataFrame:
    """Fit a least-squares regression of price on mileage for each key, using plausible offers."""
    price_varies = F.min("price") < F.max("price")
    slope = when(price_varies, regr_slope("price", "mileage")).otherwise(0.0)
    return (
        observations_df.filter(is_plausible_offer())
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("offers"),
            (avg("price") - slope * avg("mileage")).alias("intercept"),
            slope.alias("price_per_mile"),
            (F.min("mileage") < F.max("mileage")).alias("determined"),
        )
        .filter((col("offers") >= min_offers) & col("determined"))
        .drop("determined")
    )


def fit_monotone_price_curve(
    observations_df: DataFrame, band_width: int = 10_000
) -> DataFrame:
    """Fit a non-increasing isotonic regression of price on mileage band for each key.

    Spark pre-aggregates the offers to a count and a total per band. Plausible mileages span at most
    a few dozen bands, and only those aggregates are passed to the pandas UDF.
    """

    @pandas_udf("array<double>")
    def fit_isotonic(counts: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series(map(_pool_adjacent_violators, counts, totals))

    bands_df = (
        observations_df.filter(is_plausible_offer())
        .groupBy(*PRICE_KEY, band_start(col("mileage"), band_width).alias("band_start"))
        .agg(F.count("*").alias("offers"), F.sum("price").alias("total"))
    )
    sorted_bands = sort_array(collect_list(struct("band_start", "offers", "total")))
    return (
        bands_df.groupBy(*PRICE_KEY)
        .agg(sorted_bands.alias("band"))
        .withColumn("fitted_price", fit_isotonic("band.offers", "band.total"))
        .select(*PRICE_KEY, inline(arrays_zip("band", "fitted_price")))
        .withColumn("mean_price", col("band.total") / col("band.offers"))
        .select(
            *PRICE_KEY, "band.band_start", "band.offers", "mean_price", "fitted_price"
        )
    )


def _pool_adjacent_violators(
    counts: Sequence[int], totals: Sequence[int]
) -> list[float]:
    """Merge adjacent bands into their weighted mean wherever the mean price increases (PAVA)."""
    pools: list[tuple[int, int, int]] = []
    for count, total in zip(counts, totals):
        n_bands = 1
        while pools and pools[-1][2] / pools[-1][1] < total / count:
            prev_n_bands, prev_count, prev_total = pools.pop()
            n_bands += prev_n_bands
            count += prev_count
            total += prev_total
        pools.append((n_bands, count, total))
    return [total / count for n_bands, count, total in pools for _ in range(n_bands)]
