"""Numeric expressions for untrusted feeds. Invalid values become null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, shiftright, when

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def valid_price(close: Column) -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return when((close > 0) & (close < math.inf), close)


def valid_volume(volume: Column) -> Column:
    """Replace negative volumes, which feeds use to mean "unknown", with null."""
    return when(volume >= 0, volume)


def parse_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent into a finite double."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string into a bigint, truncating toward zero; null on overflow.

    Casts through a decimal type because a double loses precision beyond 53 bits.
    """
    magnitude = F.abs(text.try_cast("double"))
    exact = text.try_cast("decimal(38,19)").try_cast("bigint")
    return when(
        text.rlike(_DECIMAL_PATTERN),
        when(magnitude < 1, 0).when(magnitude < 1e19, exact),
    )


def has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Unlike a variance check, this is not affected by floating-point rounding.
    """
    return F.min(column) < F.max(column)


def median_of_sorted(sorted_values: Column) -> Column:
    """Return a sorted array's median (mean of the middle two for even sizes), or null if empty."""
    size = array_size(sorted_values)
    lower, upper = (get(sorted_values, shiftright(end, 1)) for end in (size - 1, size))
    return lower / 2 + upper / 2
