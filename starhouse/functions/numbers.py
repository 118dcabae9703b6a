"""Ratios and rounding.

Invalid divisors are handled in three ways, each with its own function: staged indicators divide by
one (``one_if_zero``), the ratio report skips the row (``null_if_zero``), and planning metrics
require a positive divisor (``safe_divide``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, concat, lit, rint, when


def one_if_zero(divisor: Column) -> Column:
    """Replace a zero divisor with one."""
    return when(divisor == 0, 1).otherwise(divisor)


def null_if_zero(divisor: Column) -> Column:
    """Replace a zero divisor with null."""
    return when(divisor != 0, divisor)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def ratio(amount: Column, divisor: Column) -> Column:
    """Return ``amount / divisor``, treating a zero divisor as one."""
    return amount / one_if_zero(divisor)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``. Multiplying first can change the last digit."""
    return ratio(part, whole) * 100


def safe_divide(amount: Column, divisor: Column) -> Column:
    """Return ``amount / divisor``, or null if the divisor is not positive."""
    return amount / positive_or_null(divisor)


def change_pct(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is not positive."""
    return safe_divide(100.0 * (current - previous), previous)


def coalesce_add(first: Column | str, second: Column | str) -> Column:
    """Add two counts, treating null as zero."""
    return zero_if_null(first) + zero_if_null(second)


def to_billions(amount: Column) -> Column:
    """Convert an amount to billions without rounding."""
    return amount / 1e9


def int_divide(amount: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", amount, lit(divisor))


def ceil_divide(amount: Column, divisor: int) -> Column:
    """Divide a positive integer ``amount`` by ``divisor``, rounding up."""
    return int_divide(amount - 1, divisor) + 1


def round_half_even(value: Column, digits: int) -> Column:
    """Scale the double, round half to even to the nearest integer, and scale back.

    This matches NumPy. ``bround`` uses the decimal representation and can differ: it rounds
    203 / 200 to 1.02, whereas the scaled double is just below the midpoint and gives 1.01.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero, as SQL does.

    Rounding to ten decimal places first removes floating-point error, so a mean on a midpoint
    rounds the same way regardless of summation order.
    """
    return F.round(F.round(value, 10), digits)


def format_percent(value: Column) -> Column:
    """Format a value like ``48.0%``: one decimal, rounded half to even, no thousands separator."""
    return concat(call_function("format_number", value, lit("0.0")), lit("%"))
