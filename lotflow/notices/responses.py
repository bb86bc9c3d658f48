"""Validation of notice downloads by status, headers and URL, without scanning response bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lotflow.functions.notice_urls import (
    extract_auction_columns,
    date_error_from_url,
    response_filename,
)
from lotflow.operators.joins import distinct_keys, deduplicate_by_key

# Download rejection reasons, as recorded in the ledger.
CONNECTION_ERROR = "ConnectionError"
HTTP_ERROR = "HTTPError"
NOT_PDF = "NotPdf"
NO_FILENAME = "NoFilename"

_MIN_ERROR_STATUS = 400
_PDF_TYPE = "application/pdf"


def _filename() -> Column:
    return response_filename(col("content_disposition"), col("url"))


def reject_reason() -> Column:
    """Return the rejection reason for a row of `responses`, or null if it is accepted."""
    content_type = col("content_type")
    return (
        when(col("status_code").isNull(), CONNECTION_ERROR)
        .when(col("status_code") >= _MIN_ERROR_STATUS, HTTP_ERROR)
        .when(content_type.isNull() | ~content_type.contains(_PDF_TYPE), NOT_PDF)
        .when(_filename().isNull(), NO_FILENAME)
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per URL with its `reject_reason` or, if accepted, its `filename`."""
    validated = responses.withColumn("reject_reason", reject_reason())
    filename = when(col("reject_reason").isNull(), _filename())
    return validated.select(
        "url", "reject_reason", filename.alias("filename")
    ).distinct()


def accepted_bodies(responses: DataFrame) -> DataFrame:
    """Return one (`url`, `content`) row per accepted download with a non-null body."""
    accepted = responses.filter(reject_reason().isNull()).select("url", "content")
    return deduplicate_by_key(accepted, "url").dropna(subset="content")


def delivered_bodies(responses: DataFrame) -> DataFrame:
    """Return (`url`, `content`) for non-error responses with a body, including duplicates.

    A response with the wrong content type or no file name may still contain a notice.
    """
    is_delivered = (col("status_code") < _MIN_ERROR_STATUS) & col("content").isNotNull()
    return responses.filter(is_delivered).select("url", "content")


def url_metadata(notices: DataFrame) -> DataFrame:
    """Parse auction metadata from each distinct URL, with a `date_error` if it has no valid date."""
    url = col("url")
    columns = extract_auction_columns(url) | {"date_error": date_error_from_url(url)}
    return distinct_keys(notices, "url").withColumns(columns)
