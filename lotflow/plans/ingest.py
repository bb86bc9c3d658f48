"""Load notices into `staging` and record each attempt in `ledger`.

Lots are written before the ledger, and notices that already have staged lots are not staged again.
If a run fails between the two writes, a rerun retries the same notices and only writes the ledger.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from lotflow.clock import run_tag, timestamp_ntz_literal
from lotflow.functions.notice_urls import SITE_ROOT
from lotflow.notices import audits, links, lots, outcomes, pdf_layout
from lotflow.operators.joins import distinct_keys, anti_join, keep_listed, lookup_join
from lotflow.schemas import AUCTION_KEY
from lotflow.sources.notice_files import attach_urls, read_notice_files
from lotflow.sources.pdf import PdfReader, read_plain_pdf
from lotflow.sources.scratch import materialize, scratch_scope
from lotflow.sources.tally import Tally
from lotflow.sources.warehouse import Warehouse


class IngestResult(NamedTuple):
    """Rows that a load appended to `staging` and `ledger`."""

    lots: DataFrame
    ledger_rows: DataFrame


def ingest_notices(
    warehouse: Warehouse, run_time: datetime, site_root: str = SITE_ROOT
) -> IngestResult:
    """Ingest every notice that is linked from an index page and not yet in the ledger."""
    new_urls = links.new_urls(
        warehouse.read("index_pages"), warehouse.read("ledger"), site_root
    )
    attempts = _build_attempts(new_urls, run_time)
    return attempt_notices(
        warehouse, attempts, warehouse.read("responses"), run_tag(run_time)
    )


def retry_failed_notices(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Retry notices that have never loaded and return each one's new status and added lot count."""
    failed_urls = outcomes.find_never_loaded_urls(warehouse.read("ledger"))
    attempts = _build_attempts(failed_urls, run_time)
    result = attempt_notices(
        warehouse, attempts, warehouse.read("responses"), run_tag(run_time)
    )
    lot_counts = result.lots.groupBy("url").agg(count("*").alias("lots_added"))
    statuses = failed_urls.join(result.ledger_rows.select("url", "status"), "url")
    return statuses.join(lot_counts, "url", "left").fillna({"lots_added": 0})


@scratch_scope()
def ingest_notice_files(
    warehouse: Warehouse,
    folder: str,
    run_time: datetime,
    reader: PdfReader = read_plain_pdf,
    unruled_tables: bool = False,
) -> IngestResult:
    """Load every PDF file in `folder`, whether or not it appears in an index page or the ledger.

    With `unruled_tables`, aligned columns without borders are parsed as a table instead of text. A
    rerun adds no lots and skips outcomes already in the ledger for the same run time.
    """
    documents = pdf_layout.extract_documents(
        read_notice_files(warehouse.spark, folder), reader
    )
    parsed_files = materialize(pdf_layout.read_documents(documents, unruled_tables))
    parsed_docs = materialize(attach_urls(parsed_files, folder))
    doc_rows = pdf_layout.as_doc_rows(parsed_docs)
    doc_pages = pdf_layout.as_doc_pages(parsed_docs)
    urls_with_table = lots.usable_table_urls(doc_rows).withColumn(
        "has_table", lit(True)
    )
    ledger = warehouse.read("ledger")
    assessed = (
        parsed_docs.withColumn(
            "status", outcomes.parse_status(col("texts").isNotNull())
        )
        .select("url", "status", timestamp_ntz_literal(run_time).alias("process_time"))
        .join(ledger.distinct(), ledger.columns, "left_anti")
        .join(urls_with_table, "url", "left")
        .fillna({"has_table": False})
    )
    return _load_notices(warehouse, assessed, doc_rows, doc_pages, run_tag(run_time))


@scratch_scope()
def reload_amended_notices(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Replace the lots of notices whose parsed content has changed, provided they still load.

    The old rows are archived in `replaced_lots` first, then one upsert replaces all affected lots.
    Returns all of `staging`, with the rows written by this run flagged as `reloaded`.
    """
    staging = warehouse.table("staging")
    tag = f"reload_{run_tag(run_time)}"
    doc_rows = warehouse.read("doc_rows")
    doc_pages = warehouse.read("doc_pages")
    changes = audits.amended_notice_changes(staging.read(), doc_rows, doc_pages)
    amended_urls = materialize(distinct_keys(changes, "url"))
    assessed = outcomes.assess_attempts(
        amended_urls, warehouse.read("responses"), doc_rows, doc_pages
    )
    notices = materialize(
        outcomes.attach_source_metadata(assessed.filter(outcomes.is_loaded()))
    )
    if not notices.isEmpty():
        old_lots = keep_listed(staging.read(), notices.select("url"))
        history = old_lots.withColumn("replaced_at", timestamp_ntz_literal(run_time))
        warehouse.table("replaced_lots").upsert(history, tag)
        staging.upsert(_build_staging_rows(notices, doc_rows, doc_pages), tag)
    reloaded_urls = distinct_keys(staging.changes(tag), "url").withColumn(
        "reloaded", lit(True)
    )
    return lookup_join(staging.read(), reloaded_urls, "url").fillna({"reloaded": False})


@scratch_scope()
def attempt_notices(
    warehouse: Warehouse, attempts: DataFrame, responses: DataFrame, tag: str
) -> IngestResult:
    """Validate and load `attempts`, which has one (`url`, `process_time`) row per notice."""
    doc_rows = warehouse.read("doc_rows")
    doc_pages = warehouse.read("doc_pages")
    assessed = outcomes.assess_attempts(
        materialize(attempts), responses, doc_rows, doc_pages
    )
    return _load_notices(warehouse, assessed, doc_rows, doc_pages, tag)


def _build_attempts(notices: DataFrame, run_time: datetime) -> DataFrame:
    return notices.select("url", timestamp_ntz_literal(run_time).alias("process_time"))


def _load_notices(
    warehouse: Warehouse,
    assessed: DataFrame,
    doc_rows: DataFrame,
    doc_pages: DataFrame,
    tag: str,
) -> IngestResult:
    staging = warehouse.table("staging")
    ledger = warehouse.table("ledger")
    notices = materialize(outcomes.attach_source_metadata(assessed))
    if notices.isEmpty():
        return IngestResult(staging.no_rows(), ledger.no_rows())

    loaded = notices.filter(outcomes.is_loaded())
    staged_urls = distinct_keys(
        keep_listed(staging.read(), loaded.select("url")), "url"
    )
    new_lots = anti_join(_build_staging_rows(loaded, doc_rows, doc_pages), staged_urls)
    appended = staging.append(new_lots, tag, Tally(lots=count("*")))
    attempt_metrics = Tally(notices=count("*"), failed=count_if(~outcomes.is_loaded()))
    return IngestResult(appended, ledger.append(notices, tag, attempt_metrics))


def _build_staging_rows(
    notices: DataFrame, doc_rows: DataFrame, doc_pages: DataFrame
) -> DataFrame:
    """Build staging rows from each assessed notice's table, falling back to its page text."""
    parsed_lots = lots.read_lots(
        keep_listed(doc_rows, notices.filter(col("has_table")).select("url")),
        keep_listed(doc_pages, notices.filter(~col("has_table")).select("url")),
    )
    return lookup_join(parsed_lots, notices.select("url", *AUCTION_KEY), "url")
