"""Reconstruct text lines and tables from the text fragments and boxes on PDF pages.

Python is only used to decode each file. Layout analysis runs as array expressions within each
document's row, so the corpus is processed in one pass without shuffling text fragments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from lotflow.functions.arrays import bind_once
from lotflow.operators.per_batch import parse_column
from lotflow.schemas import DOUBLE, TEXT, build_schema
from lotflow.sources.pdf import Page, PdfReader, read_plain_pdf

UNREADABLE = "Unreadable"

# How far, in points, an unruled cell may start to the left of its column's heading.
ALIGNMENT_TOLERANCE = 3.0

_PAGES_SCHEMA = ArrayType(
    build_schema(
        pieces=ArrayType(build_schema(x=DOUBLE, y=DOUBLE, text=TEXT)),
        boxes=ArrayType(
            build_schema(left=DOUBLE, bottom=DOUBLE, right=DOUBLE, top=DOUBLE)
        ),
    )
)


def extract_documents(
    pdf_files: DataFrame, reader: PdfReader = read_plain_pdf
) -> DataFrame:
    """Replace `content` with the parsed `pages`, or null if the reader fails on the file."""

    def read_pages(content: bytes) -> list[Page] | None:
        try:
            return list(reader(content))
        except (ImportError, MemoryError):
            # These are executor failures and must not mark the document as unreadable.
            raise
        except Exception:
            return None

    return parse_column(pdf_files, "content", read_pages, "pages", _PAGES_SCHEMA)


def page_texts(documents: DataFrame) -> DataFrame:
    """Return one row (`url`, `page_no`, `text`, `error`) per page; unreadable files get page 0."""
    pages = documents.filter(col("pages").isNull() | (size("pages") > 0)).select(
        "url", posexplode_outer("pages").alias("index", "page")
    )
    return pages.select(
        "url",
        coalesce(col("index") + 1, lit(0)).alias("page_no"),
        _page_text(col("page")).alias("text"),
        when(col("index").isNull(), UNREADABLE).alias("error"),
    )


def ruled_table_rows(documents: DataFrame) -> DataFrame:
    """Return the rows (`url`, `row_no`, `cells`) of ruled tables, numbered from 0 across pages."""
    return documents.select("url", posexplode(_ruled_table()).alias("row_no", "cells"))


def unruled_table_rows(
    documents: DataFrame, tolerance: float = ALIGNMENT_TOLERANCE
) -> DataFrame:
    """Return the table rows (`url`, `row_no`, `cells`) of documents without ruling lines.

    The header (row 0) is the first line with the most text fragments, and their positions define
    the column boundaries. Each later line with multiple fragments is a row, which excludes titles
    and footers. A column in which no fragment starts is null, so later cells do not shift.
    """
    unruled_docs = documents.filter(
        forall("pages", lambda page: size(page["boxes"]) == 0)
    )
    return unruled_docs.select(
        "url", posexplode(_unruled_table(tolerance)).alias("row_no", "cells")
    )


def read_documents(documents: DataFrame, unruled_tables: bool) -> DataFrame:
    """Replace `pages` with page `texts` and `table` rows, both null for unreadable documents.

    If `unruled_tables` is set, documents without ruling lines get a table inferred from text alignment.
    """
    table = _ruled_table()
    if unruled_tables:
        has_ruling_lines = exists("pages", lambda page: size(page["boxes"]) > 0)
        table = when(has_ruling_lines, table).otherwise(
            _unruled_table(ALIGNMENT_TOLERANCE)
        )
    parsed_df = documents.withColumns(
        {"texts": transform("pages", _page_text), "table": table}
    )
    return parsed_df.drop("pages")


def as_doc_pages(readings: DataFrame) -> DataFrame:
    """Explode the `texts` column from `read_documents` into rows (`url`, `page_no`, `text`)."""
    pages = readings.select("url", posexplode("texts").alias("page_no", "text"))
    return pages.withColumn("page_no", col("page_no") + 1)


def as_doc_rows(readings: DataFrame) -> DataFrame:
    """Explode the `table` column from `read_documents` into rows (`url`, `row_no`, `cells`)."""
    return readings.select("url", posexplode("table").alias("row_no", "cells"))


def table_cells(table_rows: DataFrame) -> DataFrame:
    """Explode table rows into one row (`url`, `row_no`, `cell_no`, `text`) per cell."""
    return table_rows.select(
        "url", "row_no", posexplode("cells").alias("cell_no", "text")
    )


def _page_text(page: Column) -> Column:
    return array_join(transform(_page_lines(page), _concat_text), "\n")


def _ruled_table() -> Column:
    return flatten(transform("pages", _ruled_rows))


def _unruled_table(tolerance: float) -> Column:
    def build_table(lines: Column) -> Column:
        piece_counts = transform(lines, lambda line: size(line))
        table_lines = F.slice(
            lines, array_position(piece_counts, array_max(piece_counts)), size(lines)
        )
        return when(size(lines) > 0, bind_once(table_lines, align_to_header))

    def align_to_header(lines: Column) -> Column:
        return transform(
            lines, lambda line: _aligned_cells(line, lines[0]["x"], tolerance)
        )

    all_lines = flatten(transform("pages", _page_lines))
    return bind_once(F.filter(all_lines, lambda line: size(line) > 1), build_table)


def _group_into_rows(items: Column, y_field: str, x_field: str) -> Column:
    """Group an array of structs by `y_field`, top to bottom, sorting each group by `x_field`."""

    def with_sort_key(item: Column, index: Column) -> Column:
        return struct(-item[y_field], item[x_field], index, item.alias("item"))

    def split_into_groups(sorted_items: Column) -> Column:
        def get_group_end(item: Column, index: Column) -> Column:
            return when(
                ~item[y_field].eqNullSafe(get(sorted_items, index + 1)[y_field]),
                index + 1,
            )

        def slice_group(start: Column, end: Column) -> Column:
            return F.slice(sorted_items, start + 1, end - start)

        group_ends = array_compact(transform(sorted_items, get_group_end))
        return array_compact(
            zip_with(array_prepend(group_ends, 0), group_ends, slice_group)
        )

    return bind_once(
        sort_array(transform(items, with_sort_key))["item"], split_into_groups
    )


def _page_lines(page: Column) -> Column:
    """Return a page's text fragments in reading order, as one array per baseline."""
    return _group_into_rows(page["pieces"], "y", "x")


def _concat_text(pieces: Column) -> Column:
    """Join the text of `pieces` with spaces, returning null if there are none."""
    return bind_once(
        pieces["text"], lambda texts: when(size(texts) > 0, array_join(texts, " "))
    )


def _ruled_rows(page: Column) -> Column:
    """Return a page's table rows from top to bottom, each as an array of cell texts."""

    def starts_in_box(piece: Column, box: Column) -> Column:
        in_x_range = (box["left"] <= piece["x"]) & (piece["x"] < box["right"])
        return in_x_range & (piece["y"] < box["top"])

    def extract_cells(boxes: Column, pieces: Column) -> Column:
        return transform(
            boxes,
            lambda box: _concat_text(
                F.filter(pieces, lambda piece: starts_in_box(piece, box))
            ),
        )

    def build_row(boxes: Column, lines: Column) -> Column:
        bottom = boxes[0]["bottom"]
        top = array_max(boxes["top"])
        row_lines = F.filter(
            lines, lambda line: (line[0]["y"] >= bottom) & (line[0]["y"] < top)
        )
        return bind_once(
            flatten(row_lines), lambda pieces: extract_cells(boxes, pieces)
        )

    box_rows = _group_into_rows(page["boxes"], "bottom", "left")
    return bind_once(
        _page_lines(page),
        lambda lines: transform(box_rows, lambda boxes: build_row(boxes, lines)),
    )


def _aligned_cells(line: Column, column_starts: Column, tolerance: float) -> Column:
    """Split a line into cell texts, given the columns' start positions in ascending order."""

    def extract_cell(start: Column, index: Column) -> Column:
        left = when(index > 0, start - tolerance).otherwise(float("-inf"))
        right = coalesce(get(column_starts, index + 1) - tolerance, lit(float("inf")))
        return _concat_text(
            F.filter(line, lambda piece: (left <= piece["x"]) & (piece["x"] < right))
        )

    return transform(column_starts, extract_cell)
