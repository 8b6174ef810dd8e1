"""Column expressions for numbers and numeric arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    if divisor == 1:
        return value
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def word_and_bit(position: Column) -> tuple[Column, Column]:
    """Return the word index and bit offset of ``position`` in a bitmap of 64-bit words."""
    return F.shiftright(position, 6), position.bitwiseAND(63).cast("int")


def bitmap_word_agg(bit_offset: Column) -> Column:
    """Aggregate rows into a 64-bit word with the bit at each ``bit_offset`` set."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(values: Column) -> Column:
    """Check whether every array element is finite. Returns null for a null array."""
    return F.forall(values, is_finite)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal notation.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def format_price(value: Column) -> Column:
    """Format to two places with decimal half-up rounding (2.675 gives 2.68), preserving nulls."""
    return (
        F.when(is_finite(value), F.format_string("%.2f", value))
        .when(F.isnan(value), "nan")
        .when(value > 0, "inf")
        .when(value < 0, "-inf")
    )
