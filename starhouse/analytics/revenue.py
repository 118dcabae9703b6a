"""Monthly revenue time series for budget planning.

Inputs are staged revenue rows. They are aggregated by month before any window function, so each
LGA's window partition holds one row per calendar month, regardless of input volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lag, lit, percentile, when

from starhouse.functions.numbers import change_pct, safe_divide
from starhouse.functions.periods import Period, month_index, month_label
from starhouse.operators.joins import union_by_name


def compute_revenue_trend(revenue: DataFrame) -> DataFrame:
    """Compute monthly, YTD and trailing 12-month revenue, YoY change and IGR share per LGA."""
    monthly = (
        revenue.dropna(subset=["lga", "year_month"])
        .groupBy("lga", "year", "year_month")
        .agg(
            F.sum("total_revenue").alias("revenue"), F.sum("igr_collected").alias("own")
        )
        .withColumn("month", month_index("year_month"))
    )
    amount = col("revenue")
    lga_window = Window.partitionBy("lga").orderBy("month")
    ytd_window = Window.partitionBy("lga", "year").orderBy("month")
    prior_year_amount = F.max(amount).over(lga_window.rangeBetween(-12, -12))
    return monthly.select(
        "lga",
        "year_month",
        amount,
        F.sum(amount).over(ytd_window).alias("year_to_date"),
        F.sum(amount).over(lga_window.rangeBetween(-11, 0)).alias("trailing_12"),
        change_pct(amount, prior_year_amount).alias("yearly_change_pct"),
        safe_divide(100.0 * col("own"), amount).alias("igr_share_pct"),
    )


def find_revenue_anomalies(
    revenue: DataFrame, factor: float = 1.5, window_radius: int = 6, min_months: int = 6
) -> DataFrame:
    """Find months with revenue more than ``factor`` times above or below the LGA's baseline.

    The baseline is the rolling median of filed months within ``window_radius`` months either side,
    and requires at least ``min_months`` of them. ``likely_cause`` is ``filed_again`` if the mean of
    multiple filings is within the expected range, ``mistyped_total`` if the sum of the revenue
    components is, and ``unexplained`` otherwise.
    """
    monthly = (
        revenue.dropna(subset=["lga", "year_month", "total_revenue"])
        .groupBy("lga", "year_month")
        .agg(
            F.sum("total_revenue").alias("revenue"),
            count("*").alias("filings"),
            F.sum(col("igr_collected") + col("federal_allocation")).alias("parts"),
        )
        .withColumn("month", month_index("year_month"))
    )
    window = (
        Window.partitionBy("lga")
        .orderBy("month")
        .rangeBetween(-window_radius, window_radius)
    )
    has_enough_months = count("*").over(window) >= min_months
    rolling_median = when(has_enough_months, percentile("revenue", 0.5).over(window))
    amount = col("revenue")
    baseline = col("usual_revenue")

    def is_in_expected_range(value: Column) -> Column:
        return value.between(baseline / factor, baseline * factor)

    cause = (
        when(is_in_expected_range(amount / col("filings")), "filed_again")
        .when(is_in_expected_range(col("parts")), "mistyped_total")
        .otherwise("unexplained")
    )
    return (
        monthly.withColumn("usual_revenue", rolling_median)
        .filter((baseline > 0) & ~is_in_expected_range(amount))
        .select(
            "lga",
            "year_month",
            amount,
            baseline,
            "filings",
            cause.alias("likely_cause"),
        )
    )


def find_filing_gaps(
    revenue: DataFrame, register: DataFrame, start: Period, end: Period
) -> DataFrame:
    """Find runs of months from ``start`` to ``end`` in which a registered LGA filed no total.

    Gaps are derived from successive filed months, avoiding a cross join of LGAs and months.
    """
    is_in_range = col("year_month").between(start.label, end.label)
    filed_months = (
        revenue.filter(is_in_range & col("total_revenue").isNotNull())
        .select(col("lga").alias("lga_name"), month_index("year_month").alias("month"))
        .distinct()
        .join(register, "lga_name", "left_semi")
    )
    # Add a sentinel month just outside each end of the range to detect leading and trailing gaps.
    bounds = array(month_index(lit(start.label)) - 1, month_index(lit(end.label)) + 1)
    sentinels = register.select("lga_name", explode(bounds).alias("month"))
    month = col("month")
    prev_month = col("before")
    return (
        union_by_name([filed_months, sentinels])
        .withColumn(
            "before", lag(month).over(Window.partitionBy("lga_name").orderBy(month))
        )
        .filter(month - prev_month > 1)
        .select(
            "lga_name",
            month_label(prev_month + 1).alias("gap_start"),
            month_label(month - 1).alias("gap_end"),
            (month - prev_month - 1).alias("months_missing"),
        )
    )
