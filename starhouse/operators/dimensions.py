"""Dimension members and their surrogate keys.

Each ``*_members`` function returns a dimension's expected rows. ``with_surrogate_keys`` assigns
keys for a new dimension, and ``new_members`` for the members missing from an existing one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starhouse.functions.periods import Period, period_key
from starhouse.operators.joins import anti_join_large_right, union_by_name
from starhouse.operators.ordering import ascending, with_row_number
from starhouse.schemas import DIM_MONTH, FACILITY_ATTRIBUTES, SCHOOL_ATTRIBUTES
from starhouse.session import materialize
from starhouse.sources.literals import create_literal_df


def lga_members(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct ``lga`` values across the DataFrames, as ``lga_name``."""
    return union_by_name(
        df.select(col("lga").alias("lga_name")) for df in dfs
    ).distinct()


def school_members(returns: DataFrame) -> DataFrame:
    """Return distinct combinations of school name, type, ownership and LGA, including nulls."""
    return (
        returns.withColumnRenamed("lga", "lga_name")
        .select(*SCHOOL_ATTRIBUTES)
        .distinct()
    )


def facility_members(returns: DataFrame) -> DataFrame:
    """Return distinct combinations of facility name, type, ownership and LGA, including nulls."""
    return (
        returns.withColumnRenamed("lga", "lga_name")
        .select(*FACILITY_ATTRIBUTES)
        .distinct()
    )


def year_members(returns: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Return the distinct ``years``, defaulting to the non-null years in ``returns``."""
    if years is None:
        return returns.select("year").dropna().distinct()
    return create_literal_df(
        returns.sparkSession, [(year,) for year in set(years)], "year long"
    )


def month_members(revenue: DataFrame) -> DataFrame:
    """Return month dimension rows, including ``date_key``, for the periods in staged revenue."""
    periods = revenue.select("year", "month", "year_month").dropna().distinct()
    return periods.select(period_key("year_month").alias("date_key"), "*")


def month_member_for_period(spark: SparkSession, period: Period) -> DataFrame:
    """Return the month dimension row, including ``date_key``, for one period."""
    row = (period.key, period.year, period.month_name, period.label)
    return create_literal_df(spark, [row], DIM_MONTH.schema.toDDL())


def with_surrogate_keys(members: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Assign sequential keys to distinct members, sorted by all columns for repeatable rebuilds."""
    return with_row_number(members, key, ascending(*members.columns), start)


def new_members(
    dimension: DataFrame, members: DataFrame, key: str, max_key: int
) -> DataFrame:
    """Return the members missing from the dimension, with surrogate keys above ``max_key``.

    Members that already have a key, such as months, keep it.
    """
    if key in members.columns:
        return materialize(members.subtract(dimension.select(*members.columns)))
    return with_surrogate_keys(
        anti_join_large_right(members, dimension, members.columns),
        key,
        start=max_key + 1,
    )
