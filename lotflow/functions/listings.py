"""Build search URLs for used-car offers and parse prices and mileages from the results."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    format_string,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from lotflow.functions.arrays import sorted_quantile
from lotflow.functions.text import NON_WORD_CHARACTER, digits_to_long

# Search URL template. The positional arguments are make, model and year.
SEARCH_URL = (
    "https://offers.example/results?make=%1$s&model=%2$s"
    "&zip=10706&localization=country&minyear=%3$s&maxyear=%3$s"
)

# Inclusive bounds. Values outside them are treated as fake listings or typos.
PLAUSIBLE_PRICE_RANGE = (500, 500_000)
PLAUSIBLE_MILEAGE_RANGE = (0, 500_000)


def url_slug(text: Column) -> Column:
    """Lowercase `text` and remove everything except letters, numbers and underscores."""
    return lower(regexp_replace(text, f"{NON_WORD_CHARACTER}+", ""))


def search_url(
    make: Column, model: Column, year: Column, template: str = SEARCH_URL
) -> Column:
    """Build the search URL for a make, model and year, or return null if any of them is null."""
    is_complete = make.isNotNull() & model.isNotNull() & year.isNotNull()
    return when(
        is_complete, format_string(template, url_slug(make), url_slug(model), year)
    )


def _parse_padded_number(text: Column, trim_chars: str) -> Column:
    return digits_to_long(replace(btrim(text, lit(trim_chars)), lit(",")))


def parse_price(text: Column) -> Column:
    """Parse a whole-dollar price such as `$12,500`, or return null if it is malformed."""
    return _parse_padded_number(text, "$")


def parse_mileage(text: Column) -> Column:
    """Parse a mileage such as `45,000 mi.`, or return null if it is malformed."""
    return _parse_padded_number(text, " mi.")


def sorted_array_statistics(sorted_values: Column, suffix: str) -> list[Column]:
    """Return the max, min and exact median of an ascending array, aliased as `<stat>_<suffix>`."""
    return [
        try_element_at(sorted_values, lit(-1)).alias(f"max_{suffix}"),
        get(sorted_values, 0).alias(f"min_{suffix}"),
        sorted_quantile(sorted_values, 0.5).alias(f"median_{suffix}"),
    ]


def is_plausible_offer() -> Column:
    """Check whether both `price` and `mileage` are within their plausible ranges."""
    return col("price").between(*PLAUSIBLE_PRICE_RANGE) & col("mileage").between(
        *PLAUSIBLE_MILEAGE_RANGE
    )
