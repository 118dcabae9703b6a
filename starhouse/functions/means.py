"""Exact means of indicators with two decimal places.

Floating-point sums depend on summation order, which is nondeterministic on a cluster. Summing
integer hundredths instead makes the mean deterministic and lets partial sums be merged later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod, rint, when

from starhouse.functions.numbers import positive_or_null, safe_divide


def to_hundredths(indicator: Column | str) -> Column:
    """Scale a two-decimal value to integer hundredths, in a type wide enough to sum safely."""
    value = col(indicator) if isinstance(indicator, str) else indicator
    return rint(value * 100).cast("decimal(24,0)")


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` values summing to ``total`` hundredths, or null if empty."""
    return safe_divide(total.cast("double"), count * 100.0)


def rounded_mean_of_hundredths(total: Column, count: Column, digits: int) -> Column:
    """Return ``mean_of_hundredths`` rounded half to even, to 0, 1 or 2 decimal places."""
    divisor = positive_or_null(count) * 10 ** (2 - digits)
    # The remainder modulo twice the divisor gives both the quotient's fractional part and parity.
    remainder = pmod(total, 2 * divisor)
    even_quotient = (total - remainder) / divisor
    increment = (
        when(2 * remainder <= divisor, 0)
        .when(2 * remainder < 3 * divisor, 1)
        .otherwise(2)
    )
    return (even_quotient + increment).cast("double") / 10**digits
