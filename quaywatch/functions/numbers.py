"""Exact arithmetic for report metrics.

A mean such as 1.005 cannot be represented exactly as a double, so floating-point rounding can go either way. Reports
therefore keep sums and counts as integers and divide once, at the end.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def to_fraction(number: float | Fraction) -> Fraction:
    """Convert a number to an exact fraction via its string representation, e.g. 2.1 becomes 21/10."""
    return Fraction(str(number))


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient as a bigint, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_as_decimal(value: Column) -> Column:
    """Sum an integer column as a wide decimal to avoid overflow."""
    return F.sum(value.cast("decimal(28,0)"))


def divide_round_to_int(
    numerator: Column, denominator: Column | int, factor: Fraction | int = 1
) -> Column:
    """Round ``factor * numerator / denominator`` to a bigint, with ties rounded away from zero.

    Both columns must be integers and the denominator non-negative. A zero denominator returns null.
    """
    dividend = numerator.cast(INTEGER_DECIMAL_TYPE) * factor.numerator
    divisor = F.lit(denominator).cast(INTEGER_DECIMAL_TYPE) * factor.denominator
    return F.when(
        divisor > 0,
        int_divide(
            dividend * 2 + F.when(dividend < 0, -divisor).otherwise(divisor),
            divisor * 2,
        ),
    )


def divide_half_up(
    numerator: Column, denominator: Column | int, scale: int, factor: Fraction | int = 1
) -> Column:
    """Round ``factor * numerator / denominator`` to ``scale`` decimals as a double. See :func:`divide_round_to_int`."""
    return divide_round_to_int(numerator, denominator, factor * 10**scale) / 10**scale


def seconds(milliseconds: Column | str) -> Column:
    """Convert integer milliseconds to seconds, rounded to two decimal places."""
    return F.round(milliseconds, -1) / 1000


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
