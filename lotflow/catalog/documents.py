"""Serialize and parse catalog documents: one per auction, with lots stored as parallel arrays.

{"global": {"auction_date": ..., "borough": ..., "location_order": ...},
 "records": {"lot_number": [...], "state": [...], ...}}
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    floor,
    from_json,
    inline,
    json_array_length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from lotflow.catalog.listing import auction_sort_keys, catalog_sort_keys
from lotflow.functions.conversions import ConversionResult, convert_lossless
from lotflow.functions.numbers import integer_divide
from lotflow.functions.text import full_match
from lotflow.operators.joins import lookup_join
from lotflow.operators.ordering import with_row_number, with_sort_sequence
from lotflow.schemas import (
    AUCTION_KEY,
    AUCTION_FIELDS,
    CATALOG_DOCUMENT_SCHEMA,
    CATALOG_RECORD_SCHEMA,
    DATE,
    INT,
    TEXT,
    build_schema,
)

# Maximum number of lots a task collects into column arrays at a time.
LOTS_PER_CHUNK = 10_000

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
_DATETIME_PATTERN = r"[+-]?\d{4,}-\d\d-\d\d([T ]\d\d:[\d:.+Z-]+)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_columnar_chunks(
    catalog_rows: DataFrame, lots_per_chunk: int = LOTS_PER_CHUNK
) -> DataFrame:
    """Group each auction's consecutive catalog rows into chunks with `records` as parallel arrays.

    `first` is the chunk's first sequence number and increases in catalog order. It may differ
    between evaluations, so materialize the result if it is used more than once.
    """
    sequenced = with_sort_sequence(catalog_rows, catalog_sort_keys(), "sequence")
    chunked = sequenced.withColumn(
        "fragment", integer_divide(col("sequence"), lots_per_chunk)
    )
    return _collect_column_arrays(chunked, "fragment", "sequence").drop("fragment")


def group_to_columnar(
    catalog_rows: DataFrame, lots_per_chunk: int = LOTS_PER_CHUNK
) -> DataFrame:
    """Return each auction's lot count (`lots`) and JSON `document`, in catalog order.

    Lots are range-sorted, then converted to column arrays and serialized in bounded chunks across
    the cluster. The final task for an auction only concatenates strings, but it still holds the
    whole document in memory; use `group_to_pages` when document size must be bounded.
    """
    # Serialized elements never start or end with a bracket, so only the enclosing pair is trimmed.
    serialized_elements = (
        btrim(to_json(col("records")[name]), lit("[]")).alias(name)
        for name in CATALOG_RECORD_SCHEMA.names
    )
    chunks = build_columnar_chunks(catalog_rows, lots_per_chunk).select(
        *AUCTION_KEY, "lots", struct("first", *serialized_elements).alias("part")
    )
    records = _json_object(
        (name, concat(lit("["), array_join(col("parts")[name], ","), lit("]")))
        for name in CATALOG_RECORD_SCHEMA.names
    )
    header = to_json(struct(*AUCTION_KEY), _JSON_WRITE_OPTIONS)
    document = _json_object([("global", header), ("records", records)])
    return (
        chunks.repartitionByRange(*auction_sort_keys())
        .groupBy(*AUCTION_KEY)
        .agg(
            F.sum("lots").alias("lots"), sort_array(collect_list("part")).alias("parts")
        )
        .sortWithinPartitions(*auction_sort_keys())
        .select(*AUCTION_KEY, "lots", document.alias("document"))
    )


def _json_object(members: Iterable[tuple[str, Column]]) -> Column:
    """Build a JSON object string from (name, value) pairs whose values are already serialized."""
    entries = (concat(lit(f'"{name}":'), value) for name, value in members)
    return concat(lit("{"), concat_ws(",", *entries), lit("}"))


def group_to_pages(catalog_rows: DataFrame, lots_per_page: int) -> DataFrame:
    """Like `group_to_columnar`, but paginate large auctions across multiple documents.

    Adds a 1-based `page` number to `global`. No value exceeds one page, regardless of auction
    size.
    """
    numbered = with_row_number(catalog_rows, catalog_sort_keys(), "position")
    auction_starts = numbered.groupBy(*AUCTION_KEY).agg(
        F.min("position").alias("start")
    )
    page = floor((col("position") - col("start")) / lots_per_page).cast("int") + 1
    paged = lookup_join(
        numbered, auction_starts, AUCTION_KEY, match_nulls=True
    ).withColumn("page", page)
    document = struct(struct(*AUCTION_KEY, "page").alias("global"), "records")
    return (
        _collect_column_arrays(paged, "page", "position")
        .orderBy(*auction_sort_keys(), "page")
        .select(
            *AUCTION_KEY,
            "lots",
            to_json(document, _JSON_WRITE_OPTIONS).alias("document"),
        )
    )


def _collect_column_arrays(df: DataFrame, chunk_col: str, order_col: str) -> DataFrame:
    """Collect `records` as parallel arrays per auction and `chunk_col`, sorted by `order_col`.

    Also adds the lot count (`lots`) and the smallest `order_col` value (`first`). Rows are
    collected as structs because calling `collect_list` on each column would drop nulls.
    """
    sorted_records = sort_array(
        collect_list(struct(order_col, *CATALOG_RECORD_SCHEMA.names))
    )
    arrays = [col("records")[name].alias(name) for name in CATALOG_RECORD_SCHEMA.names]
    chunks = df.groupBy(*AUCTION_KEY, chunk_col).agg(sorted_records.alias("records"))
    metadata_cols = {
        "lots": size("records").cast("long"),
        "first": col("records")[0][order_col],
    }
    return chunks.withColumns(metadata_cols).withColumn("records", struct(*arrays))


def flatten_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode documents (`global`, `records`) into one row per lot, with a 1-based `slot` index.

    `extra_cols` are passed through. A document with no lots yields one row with a null `slot`.
    """
    lots = posexplode_outer(arrays_zip(*CATALOG_RECORD_SCHEMA.names)).alias(
        "index", "lot"
    )
    exploded = documents.select("global.*", "records.*", *extra_cols).select(
        *AUCTION_KEY, lots, *extra_cols
    )
    return exploded.select(
        *AUCTION_KEY, (col("index") + 1).alias("slot"), "lot.*", *extra_cols
    )


def extract_document_metadata(documents: DataFrame, paged: bool = False) -> DataFrame:
    """Return each JSON `document` with its auction key, `page` (if `paged`) and lot count (`lots`).

    Only the header and the first array are parsed.
    """
    header_schema = build_schema(AUCTION_FIELDS, page=INT) if paged else AUCTION_FIELDS
    prefix_schema = build_schema(
        **{"global": header_schema}, records=build_schema(lot_number=ArrayType(INT))
    )
    json_prefix = concat(substring_index("document", '],"state":[', 1), lit("]}}"))
    lot_count = size("parsed.records.lot_number").cast("long").alias("lots")
    parsed = documents.withColumn(
        "parsed", from_json(json_prefix, prefix_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.select("parsed.global.*", lot_count, "document")


def number_documents(documents: DataFrame) -> DataFrame:
    """Add each auction's 1-based `position` to the output of `extract_document_metadata`.

    Only the auction keys are sorted.
    """
    with_metadata = extract_document_metadata(documents)
    positions = with_row_number(
        with_metadata.select(*AUCTION_KEY).distinct(), auction_sort_keys(), "position"
    )
    numbered = lookup_join(with_metadata, positions, AUCTION_KEY, match_nulls=True)
    return numbered.select("position", *with_metadata.columns)


def explode_json_arrays(files: DataFrame) -> DataFrame:
    """Explode the JSON array in each (`file`, `text`) row into `document_no` and `document`.

    `document_no` is 1-based. A file that is not a single JSON array yields one row with both
    columns null.
    """
    is_array = col("text").rlike(r"\A\s*\[") & _is_single_json_value(col("text"))
    elements = when(is_array, from_json("text", ArrayType(TEXT), _STRICT_JSON_OPTIONS))
    numbered = transform(elements, lambda document, index: struct(index + 1, document))
    null_placeholder = array(lit(None))
    exploded = inline(coalesce(numbered, null_placeholder)).alias(
        "document_no", "document"
    )
    return files.select("file", exploded)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse and validate the JSON `document` column into `global` and `records`.

    Lot numbers may be numbers or strings, and dates may include a time. Invalid documents keep
    their raw text and get a rejection `reason`.
    """
    schema = build_schema(CATALOG_DOCUMENT_SCHEMA, corrupt=TEXT)
    raw_date = col("parsed.global.auction_date")
    raw_lot_numbers = col("parsed.records.lot_number")
    auction_date = when(
        full_match(raw_date, _DATETIME_PATTERN), raw_date.try_cast(DATE)
    )

    def parse_lot_number(text: Column) -> ConversionResult:
        return convert_lossless(text, CATALOG_RECORD_SCHEMA["lot_number"])

    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"}
    parsed = from_json("document", schema, options)
    is_json = col("parsed.corrupt").isNull() & _is_single_json_value(col("document"))
    lengths = array(
        *[array_size(f"parsed.records.{name}") for name in CATALOG_RECORD_SCHEMA.names]
    )
    reason = (
        when(~is_json, "invalid_json")
        .when(exists(lengths, lambda length: length.isNull()), "missing_array")
        .when(array_min(lengths) != array_max(lengths), "unequal_arrays")
        .when(raw_date.isNotNull() & auction_date.isNull(), "bad_date")
        .when(
            exists(
                raw_lot_numbers, lambda text: parse_lot_number(text).reason.isNotNull()
            ),
            "bad_lot_number",
        )
    )
    lot_numbers = transform(raw_lot_numbers, lambda text: parse_lot_number(text).value)
    records = col("parsed.records").withField("lot_number", lot_numbers)
    validated = documents.withColumn("parsed", parsed).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    return validated.select(
        *documents.drop("document").columns,
        when(~is_valid, col("document")).alias("document"),
        "reason",
        col("parsed.global").withField("auction_date", auction_date).alias("global"),
        when(is_valid, records).alias("records"),
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that `text` is exactly one JSON value, since `from_json` ignores trailing content."""
    wrapped, with_sentinel = (
        concat(lit("["), text, lit(suffix)) for suffix in ("]", ",0]")
    )
    return json_array_length(wrapped).eqNullSafe(1) & json_array_length(
        with_sentinel
    ).eqNullSafe(2)
