"""Extract lots from a notice's table, falling back to its text if the expected header is missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
)

from lotflow.functions import lot_lines
from lotflow.functions.text import digits_to_int
from lotflow.operators.joins import distinct_keys, anti_join, keep_listed, lookup_join
from lotflow.operators.ordering import with_preceding_sum_by_key
from lotflow.operators.unions import union_to_schema
from lotflow.schemas import INT, LOT_SCHEMA, TEXT, build_schema

# Expected table headings, in the same order as the LOT_SCHEMA columns they map to.
HEADER = ("#", "YEAR", "MAKE", "PLATE#", "ST", "VEHICLE ID", "LIENHOLDER")
VIN_HEADING = HEADER[LOT_SCHEMA.names.index("vin")]

_HEADER_ROW = 0


def usable_table_urls(doc_rows: DataFrame) -> DataFrame:
    """Return the URLs whose table has exactly the expected header."""
    is_expected_header = (col("row_no") == _HEADER_ROW) & (
        col("cells") == lit(list(HEADER))
    )
    return distinct_keys(doc_rows.filter(is_expected_header), "url")


def table_lots(doc_rows: DataFrame) -> DataFrame:
    """Extract lots, with `url` and `row_no`, assuming the columns are in the expected order."""
    return _lots_from_cells(doc_rows, [lit(index) for index in range(len(HEADER))])


def union_tables_by_header(doc_rows: DataFrame) -> DataFrame:
    """Extract lots from every table with a VIN column, resolving columns by heading."""
    indexes = [array_position("cells", heading).cast("int") - 1 for heading in HEADER]
    layouts = (
        doc_rows.filter(
            (col("row_no") == _HEADER_ROW) & array_contains("cells", VIN_HEADING)
        )
        .select("url", array(*indexes).alias("indexes"))
        .distinct()
    )
    rows_with_layout = lookup_join(doc_rows, layouts, "url", "inner")
    return _lots_from_cells(
        rows_with_layout, [col("indexes")[index] for index in range(len(HEADER))]
    )


def drop_non_data_rows(lots: DataFrame) -> DataFrame:
    """Drop rows without a VIN and header rows repeated on later pages."""
    return lots.filter(col("vin").isNotNull() & (col("vin") != VIN_HEADING))


def _lots_from_cells(doc_rows: DataFrame, indexes: Sequence[Column]) -> DataFrame:
    """Map the cells at `indexes` to typed `LOT_SCHEMA` columns. Missing cells become null."""
    columns = []
    for field, index in zip(LOT_SCHEMA, indexes, strict=True):
        cell = get("cells", index)
        columns.append(
            (digits_to_int(cell) if field.dataType == INT else cell).alias(field.name)
        )
    rows = doc_rows.filter(col("row_no") != _HEADER_ROW).select(
        "url", "row_no", *columns
    )
    return drop_non_data_rows(rows).distinct()


def _distinct_pages(doc_pages: DataFrame) -> DataFrame:
    return doc_pages.select("url", "page_no", _page_text().alias("text")).distinct()


def _page_text() -> Column:
    return coalesce(col("text"), lit(""))


def assemble_document_text(doc_pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Return one row per notice with its text concatenated in page order.

    This necessarily holds an entire notice in a single value. Lot extraction works page by page
    instead.
    """
    ordered_texts = sort_array(collect_list(struct("page_no", "text")))["text"]
    return (
        _distinct_pages(doc_pages)
        .groupBy("url")
        .agg(
            count("*").alias("pages"),
            array_join(ordered_texts, separator).alias("text"),
        )
    )


def extract_text_lots(doc_pages: DataFrame) -> DataFrame:
    """Extract one lot per line containing a VIN, with `url`, `page_no`, `line_index` and `line`."""
    line = col("line")
    lines = _distinct_pages(doc_pages).select(
        "url", "page_no", posexplode(split("text", "\n")).alias("line_index", "line")
    )
    return (
        lines.withColumn("vin", lot_lines.extract_vin(line))
        .filter(col("vin").isNotNull())
        .withColumns(
            {
                "lot_number": lot_lines.extract_lot_number(line),
                "model_year": lot_lines.extract_model_year(line),
                "make": lit(None).cast(TEXT),
                "license_plate": lot_lines.extract_plate(line),
                "state": lot_lines.extract_state(line),
                "lienholder_name": lot_lines.extract_lienholder(line, col("vin")),
            }
        )
    )


def extract_numbered_text_lots(doc_pages: DataFrame) -> DataFrame:
    """Return `extract_text_lots` plus `line_no`, the 1-based line number within the whole notice."""
    line_count = regexp_count(_page_text(), lit("\n")) + 1
    page_sizes = doc_pages.select(
        "url", "page_no", line_count.alias("lines")
    ).distinct()
    offsets = with_preceding_sum_by_key(
        page_sizes, "url", "page_no", "lines", "lines_before"
    ).drop("lines")
    line_no = (col("lines_before") + col("line_index") + 1).cast("int")
    lots_with_offsets = lookup_join(
        extract_text_lots(doc_pages), offsets, ["url", "page_no"]
    )
    return lots_with_offsets.withColumn("line_no", line_no).drop("lines_before")


def parse_lot_lines(doc_pages: DataFrame) -> DataFrame:
    """Parse lots from each notice's plain text, keyed by `url` and `line_no`."""
    return extract_numbered_text_lots(doc_pages).select(
        "url", "line_no", *LOT_SCHEMA.names
    )


def select_table_or_fallback(doc_rows: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Return every notice's lots with their `source` (table or text) and `position` within it."""
    table_urls = usable_table_urls(doc_rows)

    def with_source(lots: DataFrame, source: str, position_col: str) -> DataFrame:
        source_label = lit(source).alias("source")
        return lots.select(
            "url", col(position_col).alias("position"), source_label, *LOT_SCHEMA.names
        )

    from_tables = with_source(
        table_lots(keep_listed(doc_rows, table_urls)), "table", "row_no"
    )
    from_text = with_source(
        extract_numbered_text_lots(anti_join(doc_pages, table_urls)), "text", "line_no"
    )
    return from_tables.unionByName(from_text)


def read_lots(usable_table_rows: DataFrame, fallback_pages: DataFrame) -> DataFrame:
    """Union the lots, with `url`, from validated tables and from the other notices' page text."""
    lot_dfs = [table_lots(usable_table_rows), extract_text_lots(fallback_pages)]
    return union_to_schema(lot_dfs, build_schema(LOT_SCHEMA, url=TEXT))
