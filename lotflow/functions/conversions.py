"""Lossless conversion of strings to typed values, with a reason code for each failure.

A plain cast silently trims, rounds and overflows to null. Here a string either converts to exactly
the value it represents, or becomes null with one of the reason codes below.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    lower,
    nullif,
    repeat,
    rtrim,
    split_part,
    substr,
    substring_index,
    timestamp_add,
    to_json,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lotflow.functions.text import full_match

NOT_A_NUMBER = "not_a_number"
NOT_A_DATE = "not_a_date"
NOT_A_BOOLEAN = "not_a_boolean"
INEXACT = "inexact"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
EMPTY_FOLDER_NAME = "empty_folder_name"
UNSUPPORTED_TYPE = "unsupported_type"

# Field metadata key that marks a partition column.
PARTITION_COLUMN_KEY = "names_folders"

NUMBER_PATTERN = r"-?[0-9]++(\.[0-9]++)?"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]++)?)?)?"
)
_DATE_LENGTH = len("yyyy-MM-dd")
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")
# Field metadata key under which Spark stores the declared type of a CHAR or VARCHAR column.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# A cast value and its failure conditions, keyed by reason code in priority order.
_CastAttempt = tuple[Column, dict[str, Column]]


class ConversionResult(NamedTuple):
    """The converted `value`, or the `reason` the conversion failed. Both are null for null input."""

    value: Column
    reason: Column


def convert_lossless(text: Column, field: StructField) -> ConversionResult:
    """Convert `text` to the data type of `field`, rejecting invalid or lossy conversions.

    Numbers consist of an optional minus sign, digits and an optional fractional part. Dates and
    timestamps use ISO format without a time zone; `TimestampType` columns interpret them as UTC.
    Booleans are true, false, yes or no (case-insensitive).
    """
    match field.dataType:
        case StringType():
            value, error_conditions = _convert_string(text, field.metadata)
        case IntegralType() | DecimalType():
            value, error_conditions = _convert_fixed_point(text, field.dataType)
        case FloatType() | DoubleType():
            value, error_conditions = _convert_floating_point(text, field.dataType)
        case DateType():
            value, error_conditions = _convert_datetime(
                text, field.dataType, _DATE_LENGTH
            )
        case TimestampNTZType():
            value, error_conditions = _convert_datetime(
                text, field.dataType, _TIMESTAMP_LENGTH
            )
        case TimestampType():
            timestamp_str, error_conditions = _convert_datetime(
                text, StringType(), _TIMESTAMP_LENGTH
            )
            value = concat(timestamp_str, lit("Z")).try_cast(field.dataType)
        case BinaryType():
            value, error_conditions = text.cast(field.dataType), {}
        case BooleanType():
            value = lower(text).isin("true", "yes")
            error_conditions = {
                NOT_A_BOOLEAN: ~value & ~lower(text).isin("false", "no")
            }
        case _:
            value, error_conditions = lit(None).cast(field.dataType), {
                UNSUPPORTED_TYPE: text.isNotNull()
            }
    reason_exprs = (
        when(condition, reason) for reason, condition in error_conditions.items()
    )
    reason = when(text.isNotNull(), coalesce(*reason_exprs, lit(None).cast("string")))
    return ConversionResult(when(reason.isNull(), value), reason)


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Serialize `value` so it round-trips through `convert_lossless` under any session config.

    Nested types do not round-trip and are serialized as JSON.
    """
    match data_type:
        case FractionalType():
            return _expand_scientific_notation(value.cast("string"))
        case TimestampType():
            epoch = lit("1970-01-01").cast("timestamp_ntz")
            return timestamp_add("MICROSECOND", unix_micros(value), epoch).cast(
                "string"
            )
        case ArrayType() | MapType() | StructType() | VariantType():
            return to_json(value)
        case _:
            return value.cast("string")


def split_number(text: Column) -> tuple[Column, Column]:
    """Split a numeric string into its integer part and its fractional part without trailing zeros."""
    fractional_part = rtrim(split_part(text, lit("."), lit(2)), lit("0"))
    return substring_index(text, ".", 1), fractional_part


def _expand_scientific_notation(number: Column) -> Column:
    """Expand e.g. `1.25E-3` to `0.00125`. Strings without an exponent are returned unchanged."""
    exponent = split_part(number, lit("E"), lit(2)).try_cast("int")
    digits = translate(substring_index(number, "E", 1), "-.", "")
    zero = lit("0")
    padded = concat(repeat(zero, -exponent), digits, repeat(zero, exponent))
    integer_length = greatest(exponent, lit(0)) + 1
    fractional_part = nullif(rtrim(substr(padded, integer_length + 1), zero), lit(""))
    sign = when(number.startswith("-"), "-").otherwise("")
    expanded = concat(
        sign, concat_ws(".", left(padded, integer_length), fractional_part)
    )
    return when(exponent.isNull(), number).otherwise(expanded)


def _convert_string(text: Column, metadata: dict) -> _CastAttempt:
    error_conditions = {}
    if length_match := re.fullmatch(
        r"(?:var)?char\((\d+)\)", metadata.get(_CHAR_VARCHAR_METADATA_KEY, "")
    ):
        error_conditions[TOO_LONG] = length(text) > int(length_match[1])
    if metadata.get(PARTITION_COLUMN_KEY):
        error_conditions[EMPTY_FOLDER_NAME] = text == ""
    return text, error_conditions


def _convert_fixed_point(text: Column, data_type: DataType) -> _CastAttempt:
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    integer_part, fractional_part = split_number(text)
    value = (
        concat(integer_part, lit("."), fractional_part) if scale else integer_part
    ).try_cast(data_type)
    return value, {
        NOT_A_NUMBER: ~full_match(text, NUMBER_PATTERN),
        INEXACT: length(fractional_part) > scale,
        OUT_OF_RANGE: value.isNull(),
    }


def _convert_floating_point(text: Column, data_type: DataType) -> _CastAttempt:
    """Cast to float or double. The cast is exact if the significant digits round-trip."""

    def significant_digits(number: Column) -> Column:
        return btrim(translate(substring_index(number, "E", 1), "-.", ""), lit("0"))

    value = text.try_cast(data_type)
    return value, {
        NOT_A_NUMBER: ~full_match(text, NUMBER_PATTERN),
        OUT_OF_RANGE: F.abs(value) == float("inf"),
        INEXACT: significant_digits(value.cast("string")) != significant_digits(text),
    }


def _convert_datetime(
    text: Column, data_type: DataType, significant_length: int
) -> _CastAttempt:
    timestamp = text.try_cast("timestamp_ntz")
    return timestamp.cast(data_type), {
        NOT_A_DATE: ~full_match(text, _TIMESTAMP_PATTERN) | timestamp.isNull(),
        INEXACT: substr(text, lit(significant_length + 1)).rlike("[1-9]"),
    }
