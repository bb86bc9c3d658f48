"""Market trends across consecutive scrapes and months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    lag,
    percentile_approx,
    sequence,
    trunc,
    try_divide,
    when,
)

from lotflow.functions.numbers import integer_divide
from lotflow.operators.heavy_groups import HeavyGroups
from lotflow.operators.joins import distinct_keys, lookup_join
from lotflow.operators.ordering import with_row_number
from lotflow.operators.quantiles import exact_quantiles
from lotflow.prices.scrapes import asking_prices, pair_price_mileage, price_texts
from lotflow.schemas import PRICE_KEY, SCRAPE_KEY
from lotflow.sources.scratch import materialize

SPREAD_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Number of consecutive scrapes compared per window partition, which bounds its size for hot keys.
_SCRAPES_PER_BLOCK = 64


def fetch_month() -> Column:
    """Truncate `fetched_at` to the first day of the month, aliased as `month`."""
    return trunc("fetched_at", "month").alias("month")


def monthly_price_trend(listing_fields: DataFrame) -> DataFrame:
    """Compute each key's exact monthly median asking price and its month-over-month ratio."""
    keys = [*PRICE_KEY, "month"]
    # The raw row count is an upper bound on the price count and needs no parsing or deduplication.
    raw_prices = price_texts(listing_fields).select(*PRICE_KEY, fetch_month())
    prices = asking_prices(listing_fields, *PRICE_KEY, fetch_month())
    medians = exact_quantiles(
        prices, keys, "price", {"median_price": 0.5}, HeavyGroups.find(raw_prices, keys)
    )
    # Each key now has one row per month, which bounds the window partition size.
    by_month = Window.partitionBy(*PRICE_KEY).orderBy("month")
    is_consecutive = lag("month").over(by_month) == add_months("month", -1)
    previous_median = when(is_consecutive, lag("median_price").over(by_month))
    return (
        medians.withColumnRenamed("count", "prices")
        .withColumn("previous_median", previous_median)
        .withColumn("price_ratio", try_divide("median_price", "previous_median"))
    )


def approx_price_quantiles(
    listing_fields: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate five price quantiles per make and year, with relative rank error <= 1/accuracy."""
    sketch = percentile_approx("price", list(SPREAD_QUANTILES.values()), accuracy)
    quantiles = [
        sketch[index].alias(name) for index, name in enumerate(SPREAD_QUANTILES)
    ]
    prices = asking_prices(listing_fields, "make", "year")
    return prices.groupBy("make", "year").agg(count("*").alias("prices"), *quantiles)


def offer_turnover(listing_fields: DataFrame) -> DataFrame:
    """Count offers retained, added, removed and reduced between consecutive scrapes of each key.

    Scrapes are numbered with a range-partitioned sort and equi-joined to their predecessors on
    that row number, so the scrapes of a hot key are distributed across tasks.
    """
    pairs = materialize(pair_price_mileage(listing_fields).drop("pos"))
    order_cols = [*PRICE_KEY, "fetched_at", "scrape_id"]
    scrapes = with_row_number(distinct_keys(pairs, *SCRAPE_KEY), order_cols, "turn")
    predecessors = scrapes.select(
        *PRICE_KEY,
        (col("turn") + 1).alias("turn"),
        col("scrape_id").alias("previous_scrape_id"),
    )
    changes = _diff_consecutive_scrapes(
        lookup_join(pairs, scrapes, SCRAPE_KEY, "inner")
    )
    return (
        scrapes.join(predecessors, [*PRICE_KEY, "turn"])
        .join(changes, "turn")
        .select(*SCRAPE_KEY, "previous_scrape_id", "kept", "added", "gone", "reduced")
    )


def _diff_consecutive_scrapes(offers: DataFrame) -> DataFrame:
    """Compare each scrape's offers with the previous scrape's, by sequence number (`turn`).

    A single shuffle partitions by mileage and block of scrapes. The last scrape of each block is
    replicated to the next block for lookback. The `added` and `gone` counts are derived from the
    totals and `kept`.
    """
    seq = col("turn")
    price = col("price")
    retained = col("kept")
    own_block, next_block = (
        integer_divide(n, _SCRAPES_PER_BLOCK) for n in (seq, seq + 1)
    )
    blocks = explode(sequence(own_block, next_block)).alias("block")
    # These rows compress so well that AQE coalescing would give each task too many to sort.
    num_parts = int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = offers.select("mileage", blocks, seq, price).repartition(
        num_parts, "mileage", "block"
    )

    offer_window = Window.partitionBy("mileage", "block", price).orderBy(seq)
    with_gaps = rows.withColumn("gap", seq - lag(seq).over(offer_window))
    deduplicated = with_gaps.filter(~col("gap").eqNullSafe(0))
    mileage_window = Window.partitionBy("mileage", "block").orderBy(seq)
    current_min = F.min(price).over(mileage_window.rangeBetween(0, 0))
    previous_min = F.min(price).over(mileage_window.rangeBetween(-1, -1))
    counts = materialize(
        deduplicated.withColumn(
            "reduced", (price == current_min) & (price < previous_min)
        )
        .filter(col("block") == own_block)
        .groupBy(seq)
        .agg(
            count("*").alias("now"),
            count_if(col("gap") == 1).alias("kept"),
            count_if("reduced").alias("reduced"),
        )
    )
    previous_counts = counts.select((seq + 1).alias("turn"), col("now").alias("before"))
    differences = {"added": col("now") - retained, "gone": col("before") - retained}
    joined = counts.join(previous_counts, "turn", "full").fillna(0)
    return joined.withColumns(differences).drop("now", "before")
