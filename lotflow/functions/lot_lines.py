"""Heuristic extraction of lot fields from one line of a notice's plain text.

Each field takes the first matching word anywhere in the line, so a six-letter make is misparsed as
the plate. `lotflow.notices.audits.fallback_parser_accuracy` measures how often that happens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, split_part, when

from lotflow.functions.text import WORD_CHARACTER, extract_first_word, strip_whitespace
from lotflow.functions.vins import VIN_PATTERN


def extract_vin(line: Column, pattern: str = VIN_PATTERN) -> Column:
    """Extract the first 17 consecutive VIN characters, even from within a longer sequence."""
    return regexp_substr(line, lit(pattern))


def extract_lienholder(line: Column, vin: Column) -> Column:
    """Extract the text after the VIN, up to any repeat of it; null if it has no word characters."""
    after_vin = split_part(line, vin, lit(2))
    return when(after_vin.rlike(WORD_CHARACTER), strip_whitespace(after_vin))


def extract_lot_number(line: Column, pattern: str = "[0-9]{1,2}") -> Column:
    """Extract the first one- or two-digit number."""
    return extract_first_word(line, pattern).cast("int")


def extract_model_year(
    line: Column, pattern: str = "19[6-9][0-9]|20[0-2][0-9]"
) -> Column:
    """Extract the first year in the range 1960 to 2029."""
    return extract_first_word(line, pattern).cast("int")


def extract_plate(line: Column, pattern: str = "[A-Za-z0-9]{6,8}") -> Column:
    """Extract the first word of six to eight ASCII alphanumeric characters."""
    return extract_first_word(line, pattern)


def extract_state(line: Column, pattern: str = "[A-Z]{2}") -> Column:
    """Extract the first word of exactly two uppercase letters."""
    return extract_first_word(line, pattern)
