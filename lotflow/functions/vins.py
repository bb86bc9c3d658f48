"""Validation and normalization of vehicle identification numbers (VINs)."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, repeat, substring, translate, trim, when

from lotflow.functions.arrays import bind_once
from lotflow.functions.numbers import integer_divide
from lotflow.functions.text import ascii_upper, full_match

VIN_LENGTH = 17
# 17 digits or uppercase letters, excluding I, O and Q.
VIN_PATTERN = "[A-HJ-NPR-Z0-9]{17}"

# Letter transliteration values and position weights for the standard check-digit algorithm.
_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
_LETTER_VALUES = "12345678123457923456789"
_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
_CHECK_DIGIT_POSITION = 9
_CHECK_DIGITS = "0123456789X"


def _compute_check_digit(vin: Column) -> Column:
    """Compute the check digit. Assumes that `vin` matches `VIN_PATTERN`."""

    def weighted_sum(numeric_vin: Column) -> Column:
        place_weights = enumerate(reversed(_WEIGHTS))
        return sum(
            integer_divide(numeric_vin, 10**place) % 10 * weight
            for place, weight in place_weights
        )

    # A transliterated VIN is a 17-digit number, which fits in a long.
    total = bind_once(
        translate(vin, _LETTERS, _LETTER_VALUES).cast("long"), weighted_sum
    )
    return substring(lit(_CHECK_DIGITS), total % len(_CHECK_DIGITS) + 1, 1)


def expected_check_digit(vin: Column) -> Column:
    """Return the expected check digit (position 9), or null if the VIN is malformed."""
    return when(full_match(vin, VIN_PATTERN), _compute_check_digit(vin))


def vin_verdict(vin: Column) -> Column:
    """Return the first failed check ('length', 'character', 'placeholder', 'check_digit') or 'valid'."""
    return (
        when(length(vin) != VIN_LENGTH, "length")
        .when(~full_match(vin, VIN_PATTERN), "character")
        .when(vin == repeat(substring(vin, 1, 1), VIN_LENGTH), "placeholder")
        .when(
            substring(vin, _CHECK_DIGIT_POSITION, 1) != _compute_check_digit(vin),
            "check_digit",
        )
        .when(vin.isNotNull(), "valid")
    )


def is_valid_vin(vin: Column) -> Column:
    """Check whether a VIN passes validation and can be used as a unique vehicle identifier."""
    return vin_verdict(vin) == "valid"


def clean_vin(vin: Column) -> Column:
    """Trim and uppercase a manually entered VIN, replacing I, O and Q with lookalike digits."""
    return translate(ascii_upper(trim(vin)), "IOQ", "100")
