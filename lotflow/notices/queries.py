"""Predefined queries over auction notices."""

from pyspark.sql import DataFrame, SparkSession

from lotflow.notices import audits, links, lots, pdf_layout, responses
from lotflow.sources.pdf import PdfReader, read_plain_pdf
from lotflow.sources.warehouse import Source, scan_table, scan_tables


def extract_document_links(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the PDF links from the notice block of every saved index page."""
    return links.extract_document_links(scan_table(spark, source, "index_pages"))


def new_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the linked notice URLs that have no ledger entry of any status."""
    return links.new_urls(*scan_tables(spark, source, "index_pages", "ledger")).select(
        "url"
    )


def notice_link_lifetimes(spark: SparkSession, source: Source) -> DataFrame:
    """Return when each link appeared on its index page, disappeared and reappeared."""
    return links.link_lifetimes(scan_table(spark, source, "index_pages"))


def validate_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the file name or rejection reason for each download."""
    return responses.validate_responses(scan_table(spark, source, "responses"))


def notice_url_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the auction date, borough and site from each downloaded URL."""
    return responses.url_metadata(scan_table(spark, source, "responses"))


def _documents(spark: SparkSession, source: Source, reader: PdfReader) -> DataFrame:
    bodies = responses.accepted_bodies(scan_table(spark, source, "responses"))
    return pdf_layout.extract_documents(bodies, reader)


def extract_pdf_pages(
    spark: SparkSession, source: Source, reader: PdfReader = read_plain_pdf
) -> DataFrame:
    """Extract the text of each page of the downloaded PDFs, with an error row per invalid file."""
    return pdf_layout.page_texts(_documents(spark, source, reader))


def extract_pdf_cells(
    spark: SparkSession, source: Source, reader: PdfReader = read_plain_pdf
) -> DataFrame:
    """Extract the cells of the ruled tables in the downloaded PDFs."""
    return pdf_layout.table_cells(
        pdf_layout.ruled_table_rows(_documents(spark, source, reader))
    )


def extract_unruled_pdf_tables(
    spark: SparkSession, source: Source, reader: PdfReader = read_plain_pdf
) -> DataFrame:
    """Extract the cells of tables that have aligned columns but no ruling lines."""
    documents = _documents(spark, source, reader)
    return pdf_layout.table_cells(pdf_layout.unruled_table_rows(documents))


def assemble_document_text(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the pages of each notice into a single text."""
    return lots.assemble_document_text(scan_table(spark, source, "doc_pages"))


def parse_lot_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse a lot from every line of notice text that contains a VIN."""
    return lots.parse_lot_lines(scan_table(spark, source, "doc_pages"))


def select_table_or_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each notice's lots from its table, falling back to text if the table is unusable."""
    return lots.select_table_or_fallback(
        *scan_tables(spark, source, "doc_rows", "doc_pages")
    )


def union_tables_by_header(spark: SparkSession, source: Source) -> DataFrame:
    """Parse lots from tables with reordered, extra or missing columns."""
    return lots.union_tables_by_header(scan_table(spark, source, "doc_rows"))


def reconcile_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Find loads that are missing, duplicated or not recorded in the ledger."""
    return audits.reconcile_ledger(*scan_tables(spark, source, "ledger", "staging"))


def amended_notice_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find vehicles added, withdrawn or corrected since their notice was staged."""
    tables = scan_tables(spark, source, "staging", "doc_rows", "doc_pages")
    return audits.amended_notice_changes(*tables)


def fallback_parser_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the per-field accuracy of the fallback text parser against the notices' tables."""
    return audits.fallback_parser_accuracy(
        *scan_tables(spark, source, "doc_rows", "doc_pages")
    )


def recover_text_makes(spark: SparkSession, source: Source) -> DataFrame:
    """Match known vehicle makes in the source lines of lots parsed from text."""
    tables = scan_tables(spark, source, "doc_rows", "doc_pages", "decoded")
    return audits.recover_text_makes(*tables)


def reissued_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of notices that list nearly the same vehicles."""
    return audits.reissued_notices(scan_table(spark, source, "staging"))
