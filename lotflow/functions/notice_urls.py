"""Parse auction metadata from notice URLs and derive the filenames of downloaded notices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    right,
    substring,
    substring_index,
    when,
)

from lotflow.functions.arrays import bind_once

SITE_ROOT = "https://notices.example"
# Borough names as they appear in URLs, in priority order for URLs that contain more than one.
BOROUGHS = ("bronx", "brooklyn", "statenisland", "queens", "manhattan")

# Ledger statuses for URLs with a missing or invalid date.
MISSING_DATE_ERROR = "IndexError"
INVALID_DATE_ERROR = "ValueError"

_DATE_DIGITS_PATTERN = "[0-9]{6,8}"
_TWO_DIGIT_YEAR_PIVOT = "69"
_VALID_YEAR_RANGE = (1678, 2261)


def absolute_url(href: Column, site_root: str = SITE_ROOT) -> Column:
    """Prepend the site root to `href`, even if `href` is already absolute."""
    return concat(lit(site_root), href)


def response_filename(content_disposition: Column, url: Column) -> Column:
    """Return everything after `filename=` in the Content-Disposition header.

    Falls back to the URL's last segment if the header is null or empty. Returns null if the header
    is present but has no filename.
    """
    header_filename = nullif(
        regexp_extract(content_disposition, "(?s)filename=(.+)", 1), lit("")
    )
    return when(content_disposition != "", header_filename).otherwise(
        substring_index(url, "/", -1)
    )


def auction_date_from_url(url: Column) -> Column:
    """Parse the URL's first sequence of six to eight digits as a month-day-year date.

    Six digits imply a two-digit year. Seven digits are tried with a one-digit day first, then with
    a one-digit month. Returns null if there is no such sequence or it is not a valid date.
    """
    return bind_once(regexp_extract(url, _DATE_DIGITS_PATTERN, 0), _parse_date_digits)


def _parse_date_digits(digits: Column) -> Column:
    short_year = right(digits, lit(2))
    long_year = right(digits, lit(4))
    century = when(short_year >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")

    def parse_date(month_width: int, day_width: int, year: Column) -> Column:
        month = substring(digits, 1, month_width)
        day = substring(digits, 1 + month_width, day_width)
        date = concat_ws("-", year, month, day).try_cast("date")
        return when(year.try_cast("int").between(*_VALID_YEAR_RANGE), date)

    return (
        when(length(digits) == 6, parse_date(2, 2, concat(century, short_year)))
        .when(
            length(digits) == 7,
            coalesce(parse_date(2, 1, long_year), parse_date(1, 2, long_year)),
        )
        .when(length(digits) == 8, parse_date(2, 2, long_year))
    )


def date_error_from_url(url: Column) -> Column:
    """Return the error status for a URL whose auction date cannot be parsed, otherwise null."""
    parse_failed = auction_date_from_url(url).isNull()
    return when(~url.rlike(_DATE_DIGITS_PATTERN), MISSING_DATE_ERROR).when(
        parse_failed, INVALID_DATE_ERROR
    )


def borough_from_url(url: Column, names: Sequence[str] = BOROUGHS) -> Column:
    """Return the first of `names` that the URL contains (case-sensitive), or null."""
    return coalesce(*[when(url.contains(name), name) for name in names])


def location_order_from_url(url: Column) -> Column:
    """Extract the site number within the borough: the first digit between `-` or `_`, default 1."""
    digit = regexp_extract(url, "[-_]([0-9])[-_]", 1)
    return when(digit != "", digit.cast("int")).otherwise(1)


def extract_auction_columns(url: Column) -> dict[str, Column]:
    """Extract the three auction key columns from a notice URL."""
    return {
        "auction_date": auction_date_from_url(url),
        "borough": borough_from_url(url),
        "location_order": location_order_from_url(url),
    }
