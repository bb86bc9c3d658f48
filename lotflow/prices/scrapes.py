"""Transformations of the scrape history, stored as one row per raw price or mileage string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    getbit,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from lotflow.functions.listings import (
    sorted_array_statistics,
    parse_mileage,
    parse_price,
)
from lotflow.functions.numbers import band_start
from lotflow.operators.heavy_groups import LIGHT_GROUP_ROWS, HeavyGroups
from lotflow.operators.joins import distinct_keys, keep_listed
from lotflow.operators.quantiles import quantiles_by_histogram
from lotflow.schemas import PRICE_KEY, SCRAPE_KEY, STATISTICS_SCHEMA
from lotflow.sources.scratch import materialize

_PARSERS = {"price": parse_price, "mileage": parse_mileage}
_MASK_BITS = 64
# Number of adjacent positions packed into one shuffle row to share the scrape's key columns.
_POSITIONS_PER_ROW = 8


def _number(field: str) -> Column:
    """Parse `text` as a number, returning null if it is non-numeric or belongs to another field."""
    return when(col("field") == field, _PARSERS[field](col("text")))


def with_price_and_mileage(listing_fields: DataFrame) -> DataFrame:
    """Replace `text` with parsed `price` and `mileage` columns; at most one is non-null per row."""
    return listing_fields.withColumns(
        {field: _number(field) for field in _PARSERS}
    ).drop("text")


def price_texts(listing_fields: DataFrame) -> DataFrame:
    """Return the raw price rows."""
    return listing_fields.filter(col("field") == "price")


def asking_prices(listing_fields: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` and `price` for each numeric price, deduplicated by scrape and position."""
    grouped = price_texts(listing_fields).groupBy("scrape_id", "pos", *columns)
    parsed = grouped.agg(F.max(parse_price(col("text"))).alias("price"))
    return parsed.filter(col("price").isNotNull()).drop("scrape_id", "pos")


def latest_priced_scrapes(listing_fields: DataFrame) -> DataFrame:
    """Return the rows of each key's latest scrape that has a numeric price."""
    priced = listing_fields.filter(_number("price").isNotNull())
    latest_id = F.max(struct("fetched_at", "scrape_id"))["scrape_id"].alias("scrape_id")
    latest_scrapes = (
        distinct_keys(priced, *SCRAPE_KEY).groupBy(*PRICE_KEY).agg(latest_id)
    )
    return keep_listed(listing_fields, materialize(latest_scrapes.select("scrape_id")))


def pivot_by_position(numbers: DataFrame) -> DataFrame:
    """Pivot to one row per scrape and `pos`, with nullable `price` and `mileage` columns.

    A single aggregation deduplicates rows and aligns the two lists. The scrape's key columns are
    larger than its values, so adjacent positions are packed into one row for the shuffle.
    """
    slots = range(_POSITIONS_PER_ROW)
    start = band_start(col("pos"), _POSITIONS_PER_ROW).alias("start")
    slotted = numbers.withColumn(
        "slot", zeroifnull(pmod("pos", lit(_POSITIONS_PER_ROW)))
    )
    slot_mask = bit_or(call_function("shiftleft", lit(1), col("slot"))).alias("filled")
    slot_aggs = [
        F.max(when(col("slot") == slot, col(field))).alias(f"{field}_{slot}")
        for slot in slots
        for field in _PARSERS
    ]
    pairs = [
        struct(*[col(f"{field}_{slot}").alias(field) for field in _PARSERS])
        for slot in slots
    ]
    return (
        slotted.groupBy(*SCRAPE_KEY, start)
        .agg(slot_mask, *slot_aggs)
        .select(
            *SCRAPE_KEY,
            "start",
            "filled",
            posexplode(array(*pairs)).alias("slot", "pair"),
        )
        .filter(getbit("filled", "slot") == 1)
        .select(*SCRAPE_KEY, (col("start") + col("slot")).alias("pos"), "pair.*")
    )


def has_price_and_mileage() -> Column:
    """Check whether a `pivot_by_position` row has both a price and a mileage."""
    return col("price").isNotNull() & col("mileage").isNotNull()


def pair_price_mileage(listing_fields: DataFrame) -> DataFrame:
    """Pair prices and mileages by position, dropping non-numeric pairs without shifting others."""
    return pivot_by_position(with_price_and_mileage(listing_fields)).filter(
        has_price_and_mileage()
    )


def scrape_stats(
    listing_fields: DataFrame, list_limit: int = LIGHT_GROUP_ROWS
) -> DataFrame:
    """Compute the count, maximum, minimum and exact median of each scrape's prices and mileages.

    A list whose positions are all below `list_limit` is at most that long and is sorted in memory.
    Checking for out-of-range positions is cheap because Parquet statistics allow data skipping.
    """
    overflow = listing_fields.filter(~col("pos").between(0, list_limit - 1))
    long_scrapes = (
        None
        if overflow.isEmpty()
        else materialize(distinct_keys(overflow, "scrape_id"))
    )
    return HeavyGroups(long_scrapes).apply(
        with_price_and_mileage(listing_fields),
        light=_stats_in_memory,
        heavy=_stats_by_histogram,
    )


def _stats_in_memory(numbers: DataFrame) -> DataFrame:
    def collect_sorted(field: str) -> Column:
        entry = when(col(field).isNotNull(), struct("pos", field))
        return sort_array(collect_set(entry)[field]).alias(field)

    sorted_arrays = numbers.groupBy(*SCRAPE_KEY).agg(*map(collect_sorted, _PARSERS))
    return sorted_arrays.select(
        *SCRAPE_KEY,
        *[size(field).cast("long").alias(f"{field}s") for field in _PARSERS],
        *[
            stat
            for field in _PARSERS
            for stat in sorted_array_statistics(col(field), field)
        ],
    )


def _stats_by_histogram(numbers: DataFrame) -> DataFrame:
    pivoted = materialize(pivot_by_position(numbers))
    stats = pivoted.groupBy(*SCRAPE_KEY).agg(
        *[count(field).alias(f"{field}s") for field in _PARSERS],
        *[F.max(field).alias(f"max_{field}") for field in _PARSERS],
        *[F.min(field).alias(f"min_{field}") for field in _PARSERS],
    )
    for field in _PARSERS:
        values = pivoted.dropna(subset=field)
        medians = quantiles_by_histogram(
            values, SCRAPE_KEY, field, {f"median_{field}": 0.5}
        )
        stats = stats.join(medians, list(SCRAPE_KEY), "left")
    return stats.select(*SCRAPE_KEY, "prices", "mileages", *STATISTICS_SCHEMA.names)


def filter_priced_scrapes(stats: DataFrame) -> DataFrame:
    """Keep only scrapes with a numeric price, so unpriced ones do not mark a key as up to date."""
    return stats.filter(col("max_price").isNotNull())


def scrape_health(listing_fields: DataFrame) -> DataFrame:
    """Count unpriced scrapes, list length mismatches and non-numeric values per day.

    Positions are counted as bits in 64-bit masks. Duplicate rows set the same bit, so only one
    row per 64 positions has to be shuffled.
    """
    bit = call_function("shiftleft", lit(1).cast("long"), pmod("pos", lit(_MASK_BITS)))
    filters = {f"{field}_texts": col("field") == field for field in _PARSERS}
    filters |= {f"{field}s": _number(field).isNotNull() for field in _PARSERS}
    masks = [
        bit_or(when(cond, bit).otherwise(0)).alias(name)
        for name, cond in filters.items()
    ]
    scrape_counts = (
        listing_fields.groupBy(*SCRAPE_KEY, band_start(col("pos"), _MASK_BITS))
        .agg(*masks)
        .withColumn("pairs", col("prices").bitwiseAND(col("mileages")))
        .groupBy(*SCRAPE_KEY)
        .agg(*[F.sum(bit_count(name)).alias(name) for name in (*filters, "pairs")])
    )
    return scrape_counts.groupBy(to_date("fetched_at").alias("fetch_date")).agg(
        count("*").alias("scrapes"),
        count_if(col("prices") == 0).alias("unpriced_scrapes"),
        count_if(col("price_texts") != col("mileage_texts")).alias("uneven_scrapes"),
        F.sum("price_texts").alias("price_texts"),
        F.sum(col("price_texts") - col("prices")).alias("bad_prices"),
        F.sum("mileage_texts").alias("mileage_texts"),
        F.sum(col("mileage_texts") - col("mileages")).alias("bad_mileages"),
        F.sum("pairs").alias("pairs"),
    )
