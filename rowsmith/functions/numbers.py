"""Lenient number parsing: text that is not a decimal number yields null instead of an error.

A number consists of ASCII digits with an optional sign, decimal point and exponent, and may be
padded with whitespace. Spark's built-in casts are not sufficient: they accept ``55f`` and ``NaN``
as doubles, and reject ``2.0`` and ``1e2`` as integers.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    rint,
    rtrim,
    when,
)

from rowsmith.functions.evaluation import apply_without_inlining
from rowsmith.functions.text import PADDING, strip

_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"^{PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT}{PADDING}\z"
_INTEGER = rf"^{PADDING}[+-]?[0-9]++{PADDING}\z"
_NOT_ZERO = r"^[^eE1-9]*+[1-9]"

# Fast path: common formats that can be cast directly and cannot overflow.
_PLAIN_INTEGER = r"^-?[0-9]{1,18}+\z"
_PLAIN_WHOLE = r"^-?[0-9]{1,18}+(?:\.0*+)?\z"
_PLAIN_NUMBER = r"^-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"


def is_numeric_text(text: Column) -> Column:
    """Check whether the text is a decimal number of any magnitude. Null input returns null."""
    return text.rlike(_NUMBER)


def is_number(text: Column) -> Column:
    """Check whether the text is a number in the range of a double. Null input returns null."""
    in_range = F.abs(strip(text).try_cast("double")) < math.inf
    return text.rlike(_NUMBER) & (text.rlike(_PLAIN_NUMBER) | in_range)


def is_whole_number_text(text: Column) -> Column:
    """Check whether the text is a whole number of any magnitude, such as ``2.0`` or ``1e999``."""
    return text.rlike(_PLAIN_WHOLE) | (
        is_numeric_text(text) & apply_without_inlining(_has_no_fraction, text)
    )


def is_whole(text: Column) -> Column:
    """Check whether the text is a whole number in the range of a double."""
    return text.rlike(_PLAIN_WHOLE) | (
        is_number(text) & apply_without_inlining(_has_no_fraction, text)
    )


def is_long_literal(text: Column) -> Column:
    """Check whether the text is a 64-bit integer with no decimal point or exponent."""
    in_range = strip(text).try_cast("long").isNotNull()
    return text.rlike(_PLAIN_INTEGER) | (text.rlike(_INTEGER) & in_range)


def parse_double(text: Column) -> Column:
    """Parse text to the nearest double, or null if it is invalid or out of range."""
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(
        is_number(text), strip(text).try_cast("double")
    )


def parse_amount(text: Column) -> Column:
    """Parse text like :func:`parse_double`, allowing commas as thousands separators."""
    return parse_double(replace(text, lit(","), lit("")))


def parse_long(text: Column) -> Column:
    """Parse text to an exact long, or null if it is not a whole number that fits in 64 bits."""

    def parse_exact(number: Column) -> Column:
        value = number.try_cast("decimal(19,0)").try_cast("long")
        is_integral = number.rlike(_PLAIN_WHOLE) | _last_digit_power(number).between(
            0, 18
        )
        return when(~number.rlike(_NOT_ZERO), 0).when(is_integral, value)

    return when(text.rlike(_PLAIN_INTEGER), text.try_cast("long")).when(
        text.rlike(_NUMBER), apply_without_inlining(parse_exact, strip(text))
    )


def canonical_number(text: Column, places: int | None = None) -> Column:
    """Normalize numeric strings to a canonical form, leaving other text unchanged.

    Values are kept exact, or rounded half away from zero to ``places`` decimals if it is set.
    """

    def normalize(number: Column) -> Column:
        sign = when(number.startswith("-"), "-").otherwise("")
        significant_digits = btrim(_mantissa_digits(number), lit("0"))
        exponent = _last_digit_power(number).cast("string")
        scientific = concat(sign, significant_digits, lit("e"), exponent)
        exact = when(number.rlike(_NOT_ZERO), scientific).otherwise("0")
        if places is None:
            return exact
        # Bound the magnitude first: casting 1e-999999999 to a decimal would expand every zero.
        magnitude = F.abs(number.try_cast("double"))
        bounded = when(magnitude < 1e-40, "0").when(magnitude < 1e40, number)
        return coalesce(_format_decimal(bounded, places), exact)

    return when(
        text.rlike(_NUMBER), apply_without_inlining(normalize, strip(text))
    ).otherwise(text)


def format_rounded_number(number: Column, places: int) -> Column:
    """Format a numeric column to ``places`` decimals, matching :func:`canonical_number`."""
    return coalesce(
        _format_decimal(number, places), canonical_number(number.cast("string"))
    )


def to_cents(amount: Column) -> Column:
    """Convert to integer cents, rounding half away from zero, so sums are exact in any order."""
    rounded = rint(amount * 100)
    # Only amounts with fractional cents need the slower decimal cast.
    decimal_cents = (amount.cast("decimal(18,2)") * 100).cast("long")
    return when(rounded / 100 == amount, rounded.cast("long")).otherwise(decimal_cents)


def _format_decimal(number: Column, places: int) -> Column:
    return number.try_cast(f"decimal(38,{places})").cast("string")


def _mantissa_digits(number: Column) -> Column:
    """Return the digits before the exponent, without the sign or decimal point."""
    return replace(regexp_extract(number, "[0-9.]+", 0), lit("."), lit(""))


def _last_digit_power(number: Column) -> Column:
    """Return the power of ten of the last non-zero digit: 2 for ``1200``, -1 for ``2550e-2``."""
    exponent = when(
        number.rlike("[eE]"), regexp_extract(number, "[eE]([+-]?[0-9]+)", 1)
    ).otherwise("0")
    scale = length(regexp_extract(number, r"\.([0-9]*)", 1))
    digits = _mantissa_digits(number)
    trailing_zeros = length(digits) - length(rtrim(digits, lit("0")))
    return exponent.try_cast("decimal(36,0)") + (trailing_zeros - scale)


def _has_no_fraction(number: Column) -> Column:
    return ~number.rlike(_NOT_ZERO) | (_last_digit_power(number) >= 0)
