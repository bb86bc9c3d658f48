"""Determine the ledger status of each attempt to load a notice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from lotflow.functions.notice_urls import extract_auction_columns, date_error_from_url
from lotflow.notices.lots import usable_table_urls
from lotflow.notices.pdf_layout import UNREADABLE
from lotflow.notices.responses import HTTP_ERROR, CONNECTION_ERROR, reject_reason
from lotflow.operators.joins import distinct_keys, keep_listed

LOADED = "loaded_url"


def is_loaded() -> Column:
    """Return whether a ledger row records a successful load."""
    return col("status") == LOADED


def parse_status(is_readable: Column) -> Column:
    """Return the status of a downloaded notice. Read errors take precedence over date errors."""
    read_error = when(~is_readable, UNREADABLE)
    return coalesce(read_error, date_error_from_url(col("url")), lit(LOADED))


def assess_attempts(
    attempts: DataFrame, responses: DataFrame, doc_rows: DataFrame, doc_pages: DataFrame
) -> DataFrame:
    """Add `status` and `has_table` to `attempts`, which has one row per `url`.

    A download rejected only for its content type or file name still loads if it has a usable table.
    A readable notice without lots counts as loaded. The other inputs are first filtered to the
    attempted URLs, so materialize `attempts` to allow a broadcast join when it is small.
    """
    responses, doc_rows, doc_pages = (
        keep_listed(df, attempts.select("url"))
        for df in (responses, doc_rows, doc_pages)
    )
    response_summary = responses.groupBy("url").agg(
        F.max(reject_reason()).alias("rejected")
    )
    enriched_df = attempts
    for flag_col, lookup_df in {
        "answered": response_summary,
        "has_table": usable_table_urls(doc_rows),
        "has_text": distinct_keys(doc_pages, "url"),
    }.items():
        flagged_df = lookup_df.withColumn(flag_col, lit(True))
        enriched_df = enriched_df.join(flagged_df, "url", "left").fillna(
            {flag_col: False}
        )

    rejection = col("rejected")
    has_table = col("has_table")
    status = (
        when(~col("answered"), CONNECTION_ERROR)
        .when(
            rejection.isin(CONNECTION_ERROR, HTTP_ERROR)
            | (rejection.isNotNull() & ~has_table),
            rejection,
        )
        .otherwise(parse_status(has_table | col("has_text")))
    )
    return enriched_df.select(*attempts.columns, status.alias("status"), "has_table")


def attach_source_metadata(notices: DataFrame) -> DataFrame:
    """Add the auction columns parsed from each row's `url`."""
    return notices.withColumns(extract_auction_columns(col("url")))


def find_never_loaded_urls(ledger: DataFrame) -> DataFrame:
    """Return the URLs for which every attempt failed, with their count of `earlier_attempts`."""
    attempt_summary = ledger.groupBy("url").agg(
        count("*").alias("earlier_attempts"), bool_or(is_loaded()).alias("loaded")
    )
    return attempt_summary.filter(~col("loaded")).drop("loaded")
