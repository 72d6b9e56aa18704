"""Digit extraction as native Spark column expressions.

The digit string of a positive number is its positional decimal form with
15 significant digits, the point removed, leading zeros stripped and trailing
zeros of the fraction dropped: 12.5 -> '125', 0.05 -> '5', 20 -> '20',
0.30000000000000004 -> '3'.  Every digit test reads that string.  Values too
short for a test give NULL there; they are not zero-filled unless asked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
)

# Largest integer the octal and hexadecimal tests accept (a signed 32-bit int).
RADIX_INT_LIMIT = 2147483647


def double_digit_string(value: Column) -> Column:
    """Digit string of a positive double, from its 15-significant-digit form."""

    def digits(sci: Column) -> Column:  # d.dddddddddddddde±XX
        mantissa = F.rtrim(F.concat(F.substring(sci, 1, 1), F.substring(sci, 3, 14)), F.lit("0"))
        exponent = F.substring(sci, 18, 5).cast("int")
        return F.rpad(mantissa, F.greatest(F.length(mantissa), exponent + 1), "0")

    # Formatting is slow; as an array element the text is made once however often it is used.
    return F.transform(F.array(F.format_string("%.14e", value)), digits)[0]


def decimal_value(value: Column) -> Column:
    """A positive double as its decimal number at 15 significant digits, exact from 10^-5 to 10^18."""
    return F.format_string("%.14e", value).try_cast("decimal(38,20)")


def significand(value: Column) -> Column:
    """A positive double at 15 significant digits without its power of ten: 12.5 gives 1.25."""
    return F.substring(F.format_string("%.14e", value), 1, 16).cast("double")


def last_decimal_digit(value: Column) -> Column:
    """``place, digit`` of the last non-zero digit of a positive double, from its 15-significant-digit form.

    The place is a power of ten: 12.5 gives -1 and '5', 0.07 gives -2 and '7', 300 gives 2 and '3'.
    """

    def last(sci: Column) -> Column:
        mantissa = F.rtrim(F.concat(F.substring(sci, 1, 1), F.substring(sci, 3, 14)), F.lit("0"))
        place = F.substring(sci, 18, 5).cast("int") - F.length(mantissa) + 1
        return F.struct(place.alias("place"), F.right(mantissa, F.lit(1)).alias("digit"))

    return F.transform(F.array(F.format_string("%.14e", value)), last)[0]


def plain_digit_string(value: Column) -> Column:
    """Digit string of a positive integer or decimal, from its exact text."""
    text = value.cast("string")
    no_trailing = F.when(F.instr(text, ".") > 0, F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))).otherwise(text)
    return F.ltrim(F.replace(no_trailing, F.lit("."), F.lit("")), F.lit("0"))


def digit_string(value: Column, data_type: DataType | None = None) -> Column:
    """Digit string of a positive value, rendered by the value's own type.

    Integers and decimals keep every digit of their exact text; floats go
    through their shortest text so that 1.1f reads as 1.1; doubles use the
    15-significant-digit form.
    """
    if isinstance(data_type, (IntegralType, DecimalType)):
        return plain_digit_string(value)
    if isinstance(data_type, FloatType):
        return double_digit_string(value.cast("string").cast("double"))
    return double_digit_string(value.cast("double"))


def pad_digits(digits: Column, width: int = 3) -> Column:
    """Right-pad a digit string with zeros so that short values count (5 -> '500')."""
    return F.rpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def _radix_leading(digits: Column, bits: int) -> Column:
    """Leading digit, in the base of 2 to the power of ``bits``, of the digit string read as an integer."""
    as_int = F.when(F.length(digits) <= 10, digits).try_cast("int")
    top = F.length(F.bin(as_int)) - 1
    return F.call_function("shiftright", as_int, top - top % bits)


def octal_leading_label(digits: Column) -> Column:
    """Leading octal digit of the digit string read as an integer; NULL above the limit."""
    return _radix_leading(digits, 3).cast("string")


def hex_leading_label(digits: Column) -> Column:
    """Leading lower-case hexadecimal digit of the digit string read as an integer."""
    return F.lower(F.hex(_radix_leading(digits, 4)))


def digit_fields(digits: Column) -> dict[str, Column]:
    """The seven digit fields of a digit string, as integer bins keyed by code.

    ``oct1`` and ``hex1`` bins are the integer values of the leading digit
    (hexadecimal 'a'..'f' become 10..15).
    """
    size = F.length(digits)
    return {
        "d1": F.substring(digits, 1, 1).cast("int"),
        "d12": F.when(size >= 2, F.substring(digits, 1, 2).cast("int")),
        "d123": F.when(size >= 3, F.substring(digits, 1, 3).cast("int")),
        "d2": F.when(size >= 2, F.substring(digits, 2, 1).cast("int")),
        "d3": F.when(size >= 3, F.substring(digits, 3, 1).cast("int")),
        "oct1": _radix_leading(digits, 3),
        "hex1": _radix_leading(digits, 4),
    }


def true_radix_leading(value: Column, base: int) -> Column:
    """The true leading digit of a positive double in ``base`` (8 or 16).

    The power of the base is estimated with a logarithm and then corrected by
    one step either way, so the result is exact: dividing by a power of two
    loses nothing.  12.5 gives 1 in base 8 and 12 in base 16.
    """
    v = value.cast("double")
    scaled = v / F.pow(F.lit(float(base)), F.floor(F.log(float(base), v)))
    fixed = F.when(scaled < 1, scaled * base).when(scaled >= base, scaled / base).otherwise(scaled)
    return F.floor(fixed).cast("int")


def is_positive_finite(value: Column, data_type: DataType | None = None) -> Column:
    """Present, strictly positive and finite (NaN and infinity excluded)."""
    if isinstance(data_type, (IntegralType, DecimalType)):
        return value.isNotNull() & (value > 0)
    v = value.cast("double")
    return v.isNotNull() & (v > 0) & (v < float("inf"))


def is_double_like(data_type: DataType | None) -> bool:
    return data_type is None or isinstance(data_type, (DoubleType, FloatType))
