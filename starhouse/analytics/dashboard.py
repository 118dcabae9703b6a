"""The analytical view of schools and the datasets behind the dashboard's widgets.

Aggregations accept the view in expanded or counted form. In counted form, a return that matches
several schools with the same name has a ``copies`` multiplicity instead of repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, lit, when

from starhouse.functions.means import (
    to_hundredths,
    mean_of_hundredths,
    rounded_mean_of_hundredths,
)
from starhouse.functions.numbers import format_percent, zero_if_null
from starhouse.operators.facts import row_multiplicity, star_join
from starhouse.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from starhouse.operators.ordering import with_row_number, repeat_rows

VIEW_COLUMNS = (
    "lga_name",
    "school_name",
    "school_type",
    "ownership",
    "enrollment_total",
    "enrollment_male",
    "enrollment_female",
    "female_enrollment_pct",
    "teachers_total",
    "student_teacher_ratio",
    "classrooms",
)

# Default ownership filter. Other ownership types are only included in the headline metrics.
DEFAULT_OWNERSHIPS = ("Public", "Private")

LgaSelection = DataFrame | Iterable[str] | None


def build_school_view(
    fact: DataFrame, dim_school: DataFrame, dim_lga: DataFrame
) -> DataFrame:
    """Join the education fact to its dimensions, resolving the LGA name from the fact's own key."""
    dimensions = {"lga_key": dim_lga, "school_key": dim_school.drop("lga_name")}
    return star_join(fact, dimensions).select(*VIEW_COLUMNS)


def build_counted_school_view(returns: DataFrame, schools: DataFrame) -> DataFrame:
    """Build the view in counted form by joining staged ``returns`` to ``schools`` on school name.

    Each return yields one row per type and ownership among the matching schools. To reduce this
    fan-out, drop either attribute from ``schools`` if the aggregation doesn't need it.
    """
    attributes = ["school_type", "ownership"]
    group_cols = [name for name in schools.columns if name in attributes]
    school_counts = schools.groupBy("school_name", *group_cols).agg(
        count("*").alias("copies")
    )
    facts = returns.withColumnRenamed("lga", "lga_name").drop(*attributes)
    output_cols = [
        name for name in VIEW_COLUMNS if name in group_cols or name not in attributes
    ]
    return null_safe_join(facts, school_counts, ["school_name"]).select(
        *output_cols, "copies"
    )


def expand_view_rows(view: DataFrame) -> DataFrame:
    """Expand a counted view into individual rows. An expanded view is returned unchanged."""
    return repeat_rows(view, "copies") if "copies" in view.columns else view


def filter_schools(
    view: DataFrame,
    lgas: LgaSelection = None,
    ownerships: Iterable[str] = DEFAULT_OWNERSHIPS,
) -> DataFrame:
    """Filter the view by LGA and ownership. An empty selection for either returns no rows.

    ``lgas`` is a list of names, a DataFrame with ``lga_name``, or ``None`` for all non-null LGAs.
    """
    filtered = view.filter(col("ownership").isin(list(ownerships))).dropna(
        subset="lga_name"
    )
    if lgas is None:
        return filtered
    if isinstance(lgas, DataFrame):
        selected_lgas = broadcast_if_small(lgas.select("lga_name").distinct())
        return null_safe_join(filtered, selected_lgas, ["lga_name"], "left_semi")
    return filtered.filter(col("lga_name").isin(list(lgas)))


def school_total_aggs(df: DataFrame) -> list[Column]:
    """Return the additive aggregates behind all dashboard metrics, which can be re-aggregated."""
    weight = row_multiplicity(df)

    def build_sum_count_aggs(column: str, prefix: str) -> list[Column]:
        return [
            F.sum(to_hundredths(column) * weight).alias(f"{prefix}_sum"),
            F.sum(when(col(column).isNotNull(), weight)).alias(f"{prefix}_count"),
        ]

    return [
        zero_if_null(F.sum(weight)).alias("schools"),
        zero_if_null(F.sum(col("enrollment_total") * weight)).alias("students"),
        *build_sum_count_aggs("student_teacher_ratio", "ratio"),
        *build_sum_count_aggs("female_enrollment_pct", "female_pct"),
    ]


def combined_total_aggs() -> list[Column]:
    """Return aggregates that roll up the partial sums from ``school_total_aggs``."""
    metric_cols = ("ratio_sum", "ratio_count", "female_pct_sum", "female_pct_count")
    return [F.sum(name).alias(name) for name in ("schools", "students", *metric_cols)]


def compute_school_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    """Derive school and student counts and both unrounded means from ``school_total_aggs``."""
    return totals.select(
        *keys,
        "schools",
        "students",
        mean_of_hundredths(*_sum_and_count("ratio")).alias("avg_ratio"),
        mean_of_hundredths(*_sum_and_count("female_pct")).alias("avg_female_pct"),
    )


def compute_headline_metrics(view: DataFrame) -> DataFrame:
    """Return one row: school and student counts, and mean ratio and female share to one decimal."""
    return view.agg(*school_total_aggs(view)).select(
        col("schools").alias("total_schools"),
        col("students").alias("total_students"),
        _rounded_mean("ratio", 1).alias("avg_student_teacher_ratio"),
        _rounded_mean("female_pct", 1).alias("avg_female_enrollment_pct"),
    )


def format_headline_metrics(view: DataFrame) -> DataFrame:
    """Return the headline metrics for display, with the female share as a percentage string."""
    pct_col = "avg_female_enrollment_pct"
    return compute_headline_metrics(view).withColumn(
        pct_col, format_percent(col(pct_col))
    )


def get_lga_options(view: DataFrame) -> DataFrame:
    """Return the distinct LGA names for the dashboard filter, with their ``sort_order``."""
    names = view.select("lga_name").dropna().distinct()
    return with_row_number(names, "sort_order", ["lga_name"]).select(
        "lga_name", "sort_order"
    )


def ratio_by_lga(view: DataFrame) -> DataFrame:
    """Compute each LGA's mean student-teacher ratio to two decimals, for the bar chart."""
    return (
        view.groupBy("lga_name")
        .agg(*school_total_aggs(view))
        .select("lga_name", _rounded_mean("ratio", 2).alias("student_teacher_ratio"))
        .orderBy("lga_name")
    )


def count_by_ownership(view: DataFrame) -> DataFrame:
    """Count rows by ownership, sorted by descending count, for the pie chart."""
    counts = view.groupBy("ownership").agg(F.sum(row_multiplicity(view)).alias("count"))
    return counts.orderBy(desc("count"), "ownership")


def cube(view: DataFrame) -> DataFrame:
    """Compute metrics by LGA, school type and ownership, with all subtotals and a grand total.

    ``rolled_up`` is the grouping ID bitmask: 4 for LGA, 2 for type and 1 for ownership. The view
    is pre-aggregated, so the cube's eightfold expansion only applies to the finest-grain totals.
    """
    dimensions = ("lga_name", "school_type", "ownership")
    totals = (
        view.groupBy(*dimensions)
        .agg(*school_total_aggs(view))
        .cube(*dimensions)
        .agg(grouping_id().cast("long").alias("rolled_up"), *combined_total_aggs())
    )
    return compute_school_metrics(totals, "rolled_up", *dimensions)


def union_dashboard_metrics(
    headline: DataFrame, ratios: DataFrame, ownerships: DataFrame
) -> DataFrame:
    """Union the three numeric datasets in long format: ``dataset``, ``label``, ``metric_value``."""
    datasets = {
        "headline": headline.unpivot([], headline.columns, "label", "metric_value"),
        "ratio_by_lga": ratios.toDF("label", "metric_value"),
        "ownership_counts": ownerships.toDF("label", "metric_value"),
    }
    return union_by_name(
        df.select(
            lit(name).alias("dataset"), "label", col("metric_value").cast("double")
        )
        for name, df in datasets.items()
    )


def _sum_and_count(metric: str) -> tuple[Column, Column]:
    return col(f"{metric}_sum"), col(f"{metric}_count")


def _rounded_mean(metric: str, digits: int) -> Column:
    return rounded_mean_of_hundredths(*_sum_and_count(metric), digits)
