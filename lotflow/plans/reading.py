"""Parse downloaded notices into `doc_pages` and `doc_rows`, the inputs to ingestion.

Each run writes its full output to `latest_readings` before copying it to the two tables. The next
run first completes any interrupted copy, so a failure does not leave a notice partially stored.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, count

from lotflow.clock import run_tag
from lotflow.notices import lots, outcomes, pdf_layout
from lotflow.notices.responses import delivered_bodies
from lotflow.operators.bloom import BloomFilter
from lotflow.operators.joins import distinct_keys, anti_join, keep_listed
from lotflow.operators.unions import union_all
from lotflow.sources.pdf import PdfReader, read_plain_pdf
from lotflow.sources.scratch import materialize, scratch_scope
from lotflow.sources.warehouse import Warehouse

_TABLE_CONVERTERS = {
    "doc_rows": pdf_layout.as_doc_rows,
    "doc_pages": pdf_layout.as_doc_pages,
}


@scratch_scope()
def read_pending_notices(
    warehouse: Warehouse, run_time: datetime, reader: PdfReader = read_plain_pdf
) -> DataFrame:
    """Parse every downloaded response body that has no stored pages or table rows.

    A body that `reader` cannot parse adds no rows and stays pending. Returns each notice's `pages`,
    `table_rows` and `lots` counts, and the `status` that ingestion would now assign to it.
    """
    latest_table = warehouse.table("latest_readings")
    tag = run_tag(run_time)
    if latest_table.versions():
        _append_missing(warehouse, latest_table.read(), tag)

    bodies = delivered_bodies(warehouse.read("responses"))
    parsed_urls = union_all(
        warehouse.read(table_name).select("url") for table_name in _TABLE_CONVERTERS
    )
    pending_urls = materialize(
        anti_join(distinct_keys(bodies, "url"), parsed_urls.distinct())
    )
    parsed_docs = latest_table.replace(
        parse_bodies_for_urls(bodies, pending_urls, reader), tag
    )
    for table_name, to_rows in _TABLE_CONVERTERS.items():
        if not to_rows(parsed_docs).isEmpty():
            warehouse.table(table_name).append(to_rows(parsed_docs), tag)
    return _build_report(parsed_docs, warehouse.read("responses"))


def parse_bodies_for_urls(
    bodies: DataFrame, urls: DataFrame, reader: PdfReader
) -> DataFrame:
    """Return one parsed row (`url`, `texts`, `table`) for each of the distinct `urls` with a body.

    A Bloom filter avoids shuffling bodies for any number of URLs, at the cost of parsing a few
    false positives.
    """
    documents = pdf_layout.extract_documents(
        BloomFilter.of(urls).passed(bodies), reader
    )
    deduplicated = pdf_layout.read_documents(
        documents, unruled_tables=True
    ).dropDuplicates(["url"])
    return keep_listed(deduplicated, urls)


def _append_missing(warehouse: Warehouse, parsed_docs: DataFrame, tag: str) -> None:
    for table_name, to_rows in _TABLE_CONVERTERS.items():
        existing_urls = distinct_keys(
            keep_listed(warehouse.read(table_name), parsed_docs.select("url")), "url"
        )
        missing_rows = to_rows(anti_join(parsed_docs, existing_urls))
        if not missing_rows.isEmpty():
            warehouse.table(table_name).append(missing_rows, tag)


def _build_report(parsed_docs: DataFrame, responses: DataFrame) -> DataFrame:
    doc_rows = pdf_layout.as_doc_rows(parsed_docs)
    doc_pages = pdf_layout.as_doc_pages(parsed_docs)
    doc_sizes = parsed_docs.select(
        "url",
        array_size("texts").cast("long").alias("pages"),
        array_size("table").cast("long").alias("table_rows"),
    )
    assessed = outcomes.assess_attempts(doc_sizes, responses, doc_rows, doc_pages).drop(
        "has_table"
    )
    urls_with_table = lots.usable_table_urls(doc_rows)
    parsed_lots = lots.read_lots(
        keep_listed(doc_rows, urls_with_table), anti_join(doc_pages, urls_with_table)
    )
    lot_counts = parsed_lots.groupBy("url").agg(count("*").alias("lots"))
    return assessed.join(lot_counts, "url", "left").fillna(0)
