"""A monthly price index that controls for the mix of vehicle models searched.

Uses a two-way fixed effects model: log price = key effect + month effect. Spark eliminates the
per-key effects and aggregates the reduced normal equations. That leaves one equation per month,
so the system is solved directly, without iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, log, struct

from lotflow.functions.listings import PLAUSIBLE_PRICE_RANGE
from lotflow.prices.scrapes import asking_prices
from lotflow.prices.trends import fetch_month
from lotflow.schemas import DATE, DOUBLE, LONG, PRICE_KEY, build_schema
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.scratch import materialize


def market_price_index(listing_fields: DataFrame) -> DataFrame:
    """Return each month's count of plausible `prices` and its index (earliest month = 100).

    The index is null for months not connected to the earliest month through shared keys.
    """
    monthly_stats = materialize(
        asking_prices(listing_fields, *PRICE_KEY, fetch_month())
        .filter(col("price").between(*PLAUSIBLE_PRICE_RANGE))
        .groupBy(*PRICE_KEY, "month")
        .agg(count("*").alias("prices"), F.sum(log("price")).alias("log_total"))
    )
    month_counts = sorted(monthly_stats.groupBy("month").agg(F.sum("prices")).collect())
    indexes = (
        _solve_price_index(
            _build_normal_equations(monthly_stats, [month for month, _ in month_counts])
        )
        if month_counts
        else []
    )
    return create_literal_df(
        listing_fields.sparkSession,
        [
            (month, price_count, index)
            for (month, price_count), index in zip(month_counts, indexes)
        ],
        build_schema(month=DATE, prices=LONG, price_index=DOUBLE),
    )


def _build_normal_equations(monthly_stats: DataFrame, months: list) -> np.ndarray:
    """Build the normal equations for the month effects, with the right-hand side as the last column."""
    month_to_index = {month: index for index, month in enumerate(months)}

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        equations = np.zeros((len(months), len(months) + 1))
        for batch in batches:
            counts, totals = np.zeros((2, len(batch), len(months)))
            exploded = batch.explode(["month", "prices", "log_total"])
            indices = exploded.index, exploded["month"].map(month_to_index)
            counts[indices], totals[indices] = exploded["prices"], exploded["log_total"]
            weights = counts / counts.sum(axis=1, keepdims=True)
            equations[:, :-1] += np.diag(counts.sum(axis=0)) - weights.T @ counts
            equations[:, -1] += totals.sum(axis=0) - weights.T @ totals.sum(axis=1)
        yield pd.DataFrame(
            {"entry": np.arange(equations.size), "value": equations.ravel()}
        )

    monthly_series = collect_list(struct("month", "prices", "log_total")).alias("cells")
    matrix_entries = (
        monthly_stats.groupBy(*PRICE_KEY)
        .agg(monthly_series)
        .select("cells.month", "cells.prices", "cells.log_total")
        .mapInPandas(compute_partial_sums, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value"))
    )
    return np.array([value for _, value in sorted(matrix_entries.collect())]).reshape(
        len(months), -1
    )


def _solve_price_index(equations: np.ndarray) -> list[float | None]:
    """Solve for each month's index, with the first month's effect fixed at zero."""
    coefficients = equations[:, :-1]
    rhs = equations[:, -1]
    connected = np.arange(len(equations)) == 0
    while (frontier := coefficients[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(equations))
    effects[free_indices] = np.linalg.solve(
        coefficients[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return [
        100 * np.exp(effect) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]
