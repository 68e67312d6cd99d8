"""Strict parsing of the API's numeric strings, and the rounding rule used by the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts ' 7.5', '4.2d' and 'NaN', so validate with a regex first.
_DECIMAL_PATTERN = r"\A-?[0-9]{1,300}+(?:\.[0-9]++)?\z"
_SCIENTIFIC_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"

# Prevents floating-point error from changing the direction in which ties are rounded.
_HALF_TOLERANCE = 1e-9


def is_number(text: Column) -> Column:
    """Check that a string is a plain decimal, with an optional exponent, that is finite as a double."""
    # A decimal of up to 300 digits cannot overflow, so nearly every row short-circuits before the cast.
    return text.rlike(_DECIMAL_PATTERN) | (
        text.rlike(_SCIENTIFIC_PATTERN)
        & (F.abs(text.try_cast("double")) < float("inf"))
    )


def parse_number(text: Column) -> Column:
    """Parse a string as a double; null if it fails ``is_number``."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_digits(text: Column, integer_type: str) -> Column:
    """Parse a string as an integer; null unless it is all ASCII digits and fits in ``integer_type``."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast(integer_type))


def round_half_away(value: Column, scale: int) -> Column:
    """Round half away from zero, treating values within 1e-9 of a tie as ties."""
    return F.round(value + F.signum(value) * _HALF_TOLERANCE, scale)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Exact integer division. The ``/`` operator casts to double, which cannot represent every 64-bit id."""
    return F.call_function("div", dividend, F.lit(divisor))
