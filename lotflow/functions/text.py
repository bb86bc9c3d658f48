"""Unicode-aware text handling and strict number parsing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"
_NAME_CHARACTERS = r"\p{L}\p{Nd}"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_word(text: Column, pattern: str) -> Column:
    """Extract the first whole word in `text` that matches `pattern`, or null if there is none."""
    word_pattern = rf"(?:\A|{NON_WORD_CHARACTER})({pattern})(?!{WORD_CHARACTER})"
    return nullif(regexp_extract(text, word_pattern, 1), lit(""))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def tokens(text: Column) -> Column:
    """Split `text` into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(rf"[^{_WHITESPACE_PATTERN}]+"), 0)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def digits_to_int(text: Column) -> Column:
    """Parse 1-9 ASCII digits as an int. Anything else, including signs and spaces, yields null."""
    return when(full_match(text, "[0-9]{1,9}"), text).cast("int")


def digits_to_long(text: Column) -> Column:
    """Parse 1-18 ASCII digits as a long. Anything else yields null."""
    return when(full_match(text, "[0-9]{1,18}"), text).cast("long")


def parse_four_digit_year(text: Column) -> Column:
    """Parse exactly four digits as a year. Anything else yields null."""
    return when(full_match(text, "[0-9]{4}"), text).cast("int")


def has_alphanumeric(name: Column) -> Column:
    """Check whether `name` has a letter or digit, ruling out placeholders like dashes or blanks."""
    return name.isNotNull() & name.rlike(f"[{_NAME_CHARACTERS}]")


def normal_name(name: Column) -> Column:
    """Uppercase a company name and collapse punctuation to single spaces; null if nothing remains."""
    normalized = regexp_replace(upper(name), f"[^{_NAME_CHARACTERS}]+", " ")
    return when(has_alphanumeric(name), trim(normalized))
