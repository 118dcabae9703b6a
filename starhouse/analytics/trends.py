"""Year-over-year trends in school enrollment and reporting.

Inputs are current returns, with one row per school and year. A window partitioned by school
therefore has at most one row per year, regardless of the size of the school's area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from starhouse.functions.numbers import change_pct
from starhouse.schemas import SCHOOL_KEY

FORWARD_FILL_COLUMNS = ("enrollment_total", "teachers_total", "classrooms")


def compute_enrollment_growth(returns_df: DataFrame) -> DataFrame:
    """Compute year-over-year growth per area, overall and for schools reporting in both years."""
    enrollment = col("enrollment_total")
    prev_enrollment = col("before")
    area_totals_df = (
        returns_df.dropna(subset="enrollment_total")
        .withColumn(
            "before", _previous_year_value(enrollment, _year_window(*SCHOOL_KEY))
        )
        .groupBy("lga", "year")
        .agg(
            F.sum(enrollment).alias("pupils"),
            count(prev_enrollment).alias("matched_schools"),
            F.sum(when(prev_enrollment.isNotNull(), enrollment)).alias("matched_now"),
            F.sum(prev_enrollment).alias("matched_before"),
        )
        .withColumn(
            "previous_pupils", _previous_year_value(col("pupils"), _year_window("lga"))
        )
    )
    return area_totals_df.select(
        "lga",
        "year",
        "pupils",
        "previous_pupils",
        change_pct(col("pupils"), col("previous_pupils")).alias("growth_pct"),
        "matched_schools",
        change_pct(col("matched_now"), col("matched_before")).alias(
            "matched_growth_pct"
        ),
    )


def compute_school_turnover(
    returns_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count schools by reporting status for each area and each year after ``first_year``."""
    year = col("year")
    window = _year_window(*SCHOOL_KEY)
    prev_year = lag(year).over(window)
    next_year = lead(year).over(window)
    status = (
        when(prev_year.isNull(), "appeared")
        .when(prev_year == year - 1, "continuing")
        .otherwise("resumed")
    )
    next_status = when(~next_year.eqNullSafe(year + 1), "silent")
    events_df = (
        returns_df.filter(year.between(first_year, last_year))
        .withColumn("statuses", array(status, next_status))
        .select("lga", year, posexplode("statuses").alias("years_on", "status"))
        .withColumn("year", year + col("years_on"))
        .filter(col("status").isNotNull() & year.between(first_year + 1, last_year))
    )
    status_names = ("continuing", "appeared", "resumed", "silent")
    counts = (count_if(col("status") == name).alias(name) for name in status_names)
    return events_df.groupBy("lga", "year").agg(*counts)


def forward_fill_years(
    returns_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one forward-filled row per year from each school's first return to its last."""
    year = col("year")
    window = _year_window(*SCHOOL_KEY)
    filled = {
        name: last(name, ignorenulls=True).over(window) for name in FORWARD_FILL_COLUMNS
    }
    valid_to = coalesce(lead(year).over(window) - 1, year)
    return (
        returns_df.filter(year.between(first_year, last_year))
        .withColumns({**filled, "reported_in": year, "holds_until": valid_to})
        .withColumn("year", explode(sequence("reported_in", "holds_until")))
        .select(
            *SCHOOL_KEY, year, (year == col("reported_in")).alias("reported"), *filled
        )
    )


def project_enrollment(
    returns_df: DataFrame, first_year: int, last_year: int, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares trend per school and forecast enrollment for ``last_year + 1``."""
    x = col("year") - (last_year + 1)
    y = col("enrollment_total").cast("double")
    # Sums of integer values are exact, so a constant series gets a slope of exactly zero.
    n = count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    determinant = n * sum_xx - sum_x * sum_x
    slope = try_divide(n * sum_xy - sum_x * sum_y, determinant)
    intercept = try_divide(sum_y * sum_xx - sum_x * sum_xy, determinant)
    return (
        returns_df.filter(col("year").between(first_year, last_year) & (y > 0))
        .groupBy(*SCHOOL_KEY)
        .agg(
            n.alias("years_used"),
            slope.alias("yearly_change"),
            greatest(intercept, lit(0.0)).alias("projected_enrollment"),
        )
        .filter(col("years_used") >= min_years)
    )


def _year_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("year")


def _previous_year_value(value: Column, window: WindowSpec) -> Column:
    return when(lag("year").over(window) + 1 == col("year"), lag(value).over(window))
