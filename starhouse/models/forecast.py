"""Monthly revenue forecasts for a budget year.

Log revenue is modelled as a linear trend per area plus a seasonal component shared by all areas.
An initial median-based fit identifies outliers such as mistyped and double-counted months, and
least squares on the remaining months gives the final trend. Each window partition holds at most
one area's training months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    median,
    pmod,
    regr_slope,
    sequence,
)

from starhouse.functions import robust
from starhouse.functions.numbers import zero_if_null
from starhouse.functions.periods import month_index, month_label
from starhouse.session import materialize

# The final fit excludes months more than this many median absolute errors from the initial fit.
_OUTLIER_ERRORS = 4.5


def forecast_revenue(
    revenue: DataFrame, budget_year: int, history_years: int = 5, min_months: int = 24
) -> DataFrame:
    """Forecast twelve months for each area with enough history, with ``actual`` where available."""
    # Months are indexed from January of the budget year, so historical months are negative.
    month = col("month")
    in_year_range = col("year").between(budget_year - history_years, budget_year)
    monthly = materialize(
        revenue.dropna(subset=["lga", "year_month"])
        .filter(in_year_range & (col("total_revenue") > 0))
        .groupBy("lga", (month_index("year_month") - budget_year * 12).alias("month"))
        .agg(F.sum("total_revenue").alias("actual"))
    )
    history = materialize(_detrend(monthly.filter(month < 0), min_months))
    seasonality = get(
        lit(_estimate_seasonality(history)), pmod(month, lit(12)).cast("int")
    )

    abs_error = F.abs(col("off_trend") - seasonality)
    median_abs_error = median(abs_error).over(Window.partitionBy("lga"))
    adjusted = col("level") - seasonality
    slope = zero_if_null(regr_slope(adjusted, month))
    trends = (
        history.withColumn("is_usual", abs_error <= _OUTLIER_ERRORS * median_abs_error)
        .filter("is_usual")
        .groupBy("lga")
        .agg(slope.alias("slope"), (avg(adjusted) - slope * avg(month)).alias("start"))
    )
    return (
        trends.withColumn("month", explode(sequence(lit(0), lit(11))))
        .join(monthly.filter(month >= 0), ["lga", "month"], "left")
        .select(
            "lga",
            month_label(month + budget_year * 12).alias("year_month"),
            exp(col("start") + col("slope") * month + seasonality).alias("forecast"),
            "actual",
        )
    )


def _detrend(history: DataFrame, min_months: int) -> DataFrame:
    """Compute log revenue (``level``) and its residual (``off_trend``) for areas with enough history."""
    area_window = Window.partitionBy("lga")
    level = col("level")
    prior_year_level = F.max(level).over(
        area_window.orderBy("month").rangeBetween(-12, -12)
    )
    monthly_growth = zero_if_null(median("yearly_step").over(area_window)) / 12
    return (
        history.withColumn("level", log("actual"))
        .withColumns(
            {
                "yearly_step": level - prior_year_level,
                "months": count("*").over(area_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn("flat", level - monthly_growth * col("month"))
        .withColumn("off_trend", col("flat") - median("flat").over(area_window))
        .select("lga", "month", "level", "off_trend")
    )


def _estimate_seasonality(history: DataFrame) -> list[float]:
    """Estimate the typical deviation from the trend for each of the twelve calendar months."""
    by_month = history.groupBy(pmod("month", lit(12))).agg(
        robust.centre(col("off_trend"))
    )
    seasonality = dict(by_month.collect())
    return [seasonality.get(month, 0.0) for month in range(12)]
