"""Render the full catalog as one pretty-printed JSON array, in bounded chunks.

Each chunk holds consecutive elements from one column array of one auction, prefixed by the brackets
and keys that precede them. No task needs to hold a whole auction, or even a whole column array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    octet_length,
    posexplode,
    transform,
    when,
)

from lotflow.catalog.documents import LOTS_PER_CHUNK, build_columnar_chunks
from lotflow.functions.json_text import to_ascii_json
from lotflow.operators.joins import lookup_join
from lotflow.operators.ordering import with_preceding_sum
from lotflow.schemas import (
    AUCTION_KEY,
    CATALOG_RECORD_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.scratch import materialize

_INDENT = "    "


def _indented_line(depth: int, text: str = "") -> str:
    return f"\n{_INDENT * depth}{text}"


_ARRAY_SUFFIX = _indented_line(3, "]")
_AUCTION_SUFFIX = _ARRAY_SUFFIX + _indented_line(2, "}") + _indented_line(1, "}")


def render_array_chunks(
    catalog_rows: DataFrame, lots_per_chunk: int = LOTS_PER_CHUNK
) -> DataFrame:
    """Render catalog rows as chunks of a JSON array, each with its `text` and byte `offset`."""
    chunks = materialize(build_columnar_chunks(catalog_rows, lots_per_chunk))
    first_chunk_id, last_chunk_id = chunks.agg(F.min("first"), F.max("first")).first()
    if first_chunk_id is None:
        return create_literal_df(
            catalog_rows.sparkSession, [(0, "[]")], build_schema(offset=LONG, text=TEXT)
        )

    auction_starts = chunks.groupBy(*AUCTION_KEY).agg(F.min("first").alias("start"))
    arrays = [
        col("records")[name].cast("array<string>")
        for name in CATALOG_RECORD_SCHEMA.names
    ]
    column_chunks = lookup_join(
        chunks, auction_starts, AUCTION_KEY, match_nulls=True
    ).select(
        *AUCTION_KEY,
        "start",
        "first",
        posexplode(array(arrays)).alias("column", "values"),
    )
    is_last = (col("first") == last_chunk_id) & (
        col("column") == len(CATALOG_RECORD_SCHEMA) - 1
    )
    suffix = when(is_last, _AUCTION_SUFFIX + _indented_line(0, "]")).otherwise("")
    text = concat(
        _chunk_prefix(col("first") == first_chunk_id), _render_elements(), suffix
    )
    sort_keys = ["start", "column", "first"]
    rendered = column_chunks.select(*sort_keys, text.alias("text"))
    return with_preceding_sum(rendered, sort_keys, octet_length("text"), "offset").drop(
        *sort_keys
    )


def _chunk_prefix(is_first_chunk: Column) -> Column:
    """Build the JSON between the previous chunk's last element and this chunk's first element line."""
    header_fields = {
        "auction_date": to_ascii_json(date_format("auction_date", "yyyy-MM-dd")),
        "borough": to_ascii_json(col("borough")),
        "location_order": _number(col("location_order")),
    }
    lines = (
        concat(lit(_indented_line(3, f'"{name}": ')), value)
        for name, value in header_fields.items()
    )
    auction_prefix = concat(
        when(is_first_chunk, "[").otherwise(f"{_AUCTION_SUFFIX},"),
        lit(_indented_line(1, "{") + _indented_line(2, '"global": {')),
        concat_ws(",", *lines),
        lit(_indented_line(2, "},") + _indented_line(2, '"records": {')),
    )
    key_lines = lit(
        [_indented_line(3, f'"{name}": [') for name in CATALOG_RECORD_SCHEMA.names]
    )
    key_prefix = when(col("column") == 0, auction_prefix).otherwise(f"{_ARRAY_SUFFIX},")
    array_prefix = concat(key_prefix, key_lines[col("column")])
    return when(col("first") == col("start"), array_prefix).otherwise(",")


def _render_elements() -> Column:
    numeric_indices = [
        i for i, field in enumerate(CATALOG_RECORD_SCHEMA) if field.dataType == INT
    ]

    def render_line(value: Column) -> Column:
        json_value = when(
            col("column").isin(numeric_indices), _number(value)
        ).otherwise(to_ascii_json(value))
        return concat(lit(_indented_line(4)), json_value)

    return array_join(transform("values", render_line), ",")


def _number(value: Column) -> Column:
    return coalesce(value.cast(TEXT), lit("null"))
