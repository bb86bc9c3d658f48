"""Helpers for the logical run time. Jobs never read the wall clock, so runs are reproducible."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, lit

# Default as-of time for the built-in queries.
DEFAULT_RUN_TIME = datetime(2025, 6, 16, 8)

PRICE_TTL_MONTHS = 6


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def run_tag(run_time: datetime) -> str:
    """Return the tag for the table versions a run writes. It is stable across restarts."""
    return f"run{run_time:%Y%m%dT%H%M%S}"


def is_upcoming(run_time: datetime) -> Column:
    """Check whether `auction_date` is on or after the run date."""
    return col("auction_date") >= lit(run_time.date())


def staleness_cutoff(run_time: datetime, months: int = PRICE_TTL_MONTHS) -> Column:
    """Return midnight on the date `months` calendar months before the run date."""
    return add_months(lit(run_time.date()), -months).cast("timestamp_ntz")


def is_stale(run_time: datetime, months: int = PRICE_TTL_MONTHS) -> Column:
    """Check whether `last_updated` is null or strictly before the staleness cutoff."""
    return coalesce(col("last_updated") < staleness_cutoff(run_time, months), lit(True))
