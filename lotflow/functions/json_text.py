"""ASCII-only JSON string encoding. `to_json` can only produce it with different escape sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    encode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

from lotflow.functions.text import full_match

# Printable ASCII, excluding the double quote and backslash.
_UNESCAPED_CHAR_PATTERN = r"[ !#-\[\]-~]"
# Maps each character with a two-character JSON escape to the character after the backslash.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}


def to_ascii_json(text: Column) -> Column:
    """Encode `text` as an ASCII-only JSON string, or as the JSON literal `null` if it is null.

    Uses two-character escapes where available, otherwise UTF-16 code units in lowercase hex.
    """
    special_chars = "".join(_SHORT_ESCAPES)
    escape_chars = "".join(_SHORT_ESCAPES.values())

    def escape_segment(segment: Column) -> Column:
        utf16_hex = lower(F.hex(encode(segment, "UTF-16BE")))
        short_escape = concat(
            lit("\\"), translate(segment, special_chars, escape_chars)
        )
        return (
            when(segment.rlike(_UNESCAPED_CHAR_PATTERN), segment)
            .when(segment.isin(*special_chars), short_escape)
            .otherwise(regexp_replace(utf16_hex, "(....)", r"\\u$1"))
        )

    segments = regexp_extract_all(text, lit(f"(?s){_UNESCAPED_CHAR_PATTERN}++|."), 0)
    escaped = array_join(transform(segments, escape_segment), "")
    content = when(full_match(text, f"{_UNESCAPED_CHAR_PATTERN}*+"), text).otherwise(
        escaped
    )
    return coalesce(concat(lit('"'), content, lit('"')), lit("null"))
