"""Reporting periods: English month names, ``YYYY-MM`` labels and month arithmetic."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    translate,
    try_element_at,
    unix_seconds,
    when,
)

from starhouse.functions.numbers import int_divide

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """A monthly reporting period."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not (1000 <= self.year <= 9999 and 1 <= self.month <= 12):
            raise ValueError(
                f"There is no period with year {self.year} and month {self.month}."
            )

    @classmethod
    def parse(cls, label: str) -> Period:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", label):
            raise ValueError(f"A period is written as YYYY-MM, not as {label!r}.")
        return cls(int(label[:4]), int(label[5:]))

    @property
    def label(self) -> str:
        return f"{self.year}-{self.month:02d}"

    @property
    def month_name(self) -> str:
        return MONTH_NAMES[self.month - 1]

    @property
    def key(self) -> int:
        return self.year * 100 + self.month

    @property
    def following(self) -> Period:
        return Period(self.year + self.month // 12, self.month % 12 + 1)


def month_number(name: Column) -> Column:
    """Map a capitalised full month name to 1-12, and anything else to null."""
    month_lookup = map_from_arrays(lit(list(MONTH_NAMES)), sequence(lit(1), lit(12)))
    return try_element_at(month_lookup, name)


def year_month(year: Column, month: Column) -> Column:
    """Format a year and month number as ``YYYY-MM``; null unless the year has four digits."""
    label = concat(year.cast("string"), lit("-"), lpad(month.cast("string"), 2, "0"))
    return when(year.between(1000, 9999), label)


def period_key(label: Column | str) -> Column:
    """Convert a label to a deterministic ``YYYYMM`` key, so loads need no coordination."""
    return translate(label, "-", "").cast("long")


def month_index(label: Column | str) -> Column:
    """Convert a label to an index in which consecutive months differ by one."""
    return (
        substring(label, 1, 4).cast("long") * 12
        + substring(label, 6, 2).cast("long")
        - 1
    )


def month_label(index: Column) -> Column:
    """Convert a ``month_index`` value back to a ``YYYY-MM`` label."""
    return year_month(int_divide(index, 12), pmod(index, lit(12)) + 1)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
