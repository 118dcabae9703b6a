"""Jobs that build the dashboard's view and datasets for the reporting year.

The jobs read the warehouse's education star schema if it exists, and fall back to landing data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starhouse.analytics import dashboard
from starhouse.operators.dimensions import school_members
from starhouse.plans import dashboard as stored
from starhouse.plans.education import load_star
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import (
    YEAR,
    read_cleaned,
    education_warehouse,
    read_staged,
)
from starhouse.queries.education_star import WITH_STAR
from starhouse.schemas import FACT_EDUCATION
from starhouse.session import materialize
from starhouse.sources.extracts import read_extract
from starhouse.sources.warehouse import Warehouse


def school_view(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Join the fact table to the school and LGA dimensions and register the SQL view ``school_view``."""
    return stored.register_school_view(
        _star_warehouse(spark, data_dir, year), year=year
    )


SCHOOL_VIEW_SQL = f"{WITH_STAR} FROM school_view"


def school_detail(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    lgas: dashboard.LgaSelection = None,
    ownerships: Iterable[str] = dashboard.DEFAULT_OWNERSHIPS,
) -> DataFrame:
    """Return the school view rows for the selected LGAs and ownership types."""
    filtered_df = dashboard.filter_schools(
        _counted_view(spark, data_dir, year), lgas, ownerships
    )
    return dashboard.expand_view_rows(filtered_df)


SCHOOL_DETAIL_SQL = f"""
{SCHOOL_VIEW_SQL} WHERE lga_name IS NOT NULL AND ownership IN ('Public', 'Private')"""


def headline_metrics(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the dashboard's four headline metrics, which are unaffected by filters."""
    view_df = _counted_view(spark, data_dir, year, without=["school_type", "ownership"])
    return dashboard.format_headline_metrics(view_df)


HEADLINE_VALUES_SQL = f"""
SELECT count(*) AS total_schools, coalesce(sum(enrollment_total), 0)::BIGINT AS total_students,
    {sql.rounded_mean("student_teacher_ratio", 1)} AS avg_student_teacher_ratio,
    {sql.rounded_mean("female_enrollment_pct", 1)} AS avg_female_enrollment_pct
FROM ({SCHOOL_VIEW_SQL})"""

HEADLINE_METRICS_SQL = f"""
SELECT * REPLACE (printf('%.1f%%', avg_female_enrollment_pct) AS avg_female_enrollment_pct)
FROM ({HEADLINE_VALUES_SQL})"""


def lga_options(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the sorted LGA names for the dashboard filter."""
    if warehouse := _find_stored_star(spark, data_dir):
        return dashboard.get_lga_options(stored.read_school_view(warehouse, year))
    # Every return matches at least its own school and so appears in the view; no join is needed.
    returns_df = read_cleaned(spark, data_dir).filter(col("year") == year)
    return dashboard.get_lga_options(returns_df.withColumnRenamed("lga", "lga_name"))


LGA_OPTIONS_SQL = f"""
SELECT lga_name, row_number() OVER (ORDER BY lga_name) AS sort_order
FROM (SELECT DISTINCT lga_name FROM ({SCHOOL_VIEW_SQL}) WHERE lga_name IS NOT NULL)
ORDER BY sort_order"""


def ratio_by_lga(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the mean student-teacher ratio of each LGA's public and private schools."""
    view_df = _counted_view(spark, data_dir, year, without=["school_type"])
    return dashboard.ratio_by_lga(dashboard.filter_schools(view_df))


RATIO_BY_LGA_SQL = f"""
SELECT lga_name, {sql.rounded_mean("student_teacher_ratio", 2)} AS student_teacher_ratio
FROM ({SCHOOL_DETAIL_SQL})
GROUP BY lga_name
ORDER BY lga_name"""


def ownership_counts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count the school view rows by ownership type (public or private)."""
    view_df = _counted_view(spark, data_dir, year, without=["school_type"])
    return dashboard.count_by_ownership(dashboard.filter_schools(view_df))


OWNERSHIP_COUNTS_SQL = f"""
SELECT ownership, count(*) AS count FROM ({SCHOOL_DETAIL_SQL})
GROUP BY ownership
ORDER BY count DESC, ownership"""


def dashboard_cube(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Precompute a metrics cube over LGA, school type and ownership, so filters need no extra query."""
    return dashboard.cube(_counted_view(spark, data_dir, year))


DASHBOARD_CUBE_SQL = f"""
SELECT grouping(lga_name, school_type, ownership)::BIGINT AS rolled_up,
    lga_name, school_type, ownership,
    count(*) AS schools, coalesce(sum(enrollment_total), 0)::BIGINT AS students,
    {sql.mean("student_teacher_ratio")} AS avg_ratio,
    {sql.mean("female_enrollment_pct")} AS avg_female_pct
FROM ({SCHOOL_VIEW_SQL})
GROUP BY CUBE (lga_name, school_type, ownership)
HAVING count(*) > 0"""


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    lgas: dashboard.LgaSelection = None,
    ownerships: Iterable[str] = dashboard.DEFAULT_OWNERSHIPS,
) -> DataFrame:
    """Write all datasets for the selected LGAs and ownership types and return the metrics.

    Defaults to the registered LGAs, or to all LGAs when reading a stored star schema.
    """
    if lgas is None and not _find_stored_star(spark, data_dir):
        lgas = read_extract(spark, data_dir, "lga_register")
    marts = Warehouse.scratch(spark)
    stored.refresh_dashboard(
        _star_warehouse(spark, data_dir, year), lgas, ownerships, year, marts
    )
    return stored.read_dashboard_metrics(marts)


# Dashboard metrics query. Expects a relation named `selected`.
_DASHBOARD_METRICS = f"""
SELECT 'headline' AS dataset, label, metric_value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({HEADLINE_VALUES_SQL}))
    UNPIVOT INCLUDE NULLS (metric_value FOR label IN (COLUMNS(*)))
UNION ALL
SELECT 'ratio_by_lga', lga_name, {sql.rounded_mean("student_teacher_ratio", 2)}
FROM selected GROUP BY lga_name
UNION ALL
SELECT 'ownership_counts', ownership, count(*) FROM selected GROUP BY ownership"""

REFRESH_DASHBOARD_SQL = f"""
WITH selected AS (FROM ({SCHOOL_DETAIL_SQL}) SEMI JOIN lga_register USING (lga_name)) {_DASHBOARD_METRICS}"""


def cached_school_view(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute all dashboard metrics with default filters from a single cached read of the view."""
    with stored.cached_school_view(
        _star_warehouse(spark, data_dir, year), year
    ) as view_df:
        filtered_df = dashboard.filter_schools(view_df)
        metrics_df = dashboard.union_dashboard_metrics(
            dashboard.compute_headline_metrics(view_df),
            dashboard.ratio_by_lga(filtered_df),
            dashboard.count_by_ownership(filtered_df),
        )
        return materialize(metrics_df)


CACHED_SCHOOL_VIEW_SQL = f"WITH selected AS ({SCHOOL_DETAIL_SQL}) {_DASHBOARD_METRICS}"


def _counted_view(
    spark: SparkSession, data_dir: str, year: int, without: Iterable[str] = ()
) -> DataFrame:
    if warehouse := _find_stored_star(spark, data_dir):
        return stored.read_school_view(warehouse, year)
    returns_df = read_staged(spark, data_dir).filter(col("year") == year)
    schools_df = school_members(read_cleaned(spark, data_dir)).drop(*without)
    return dashboard.build_counted_school_view(returns_df, schools_df)


def _find_stored_star(spark: SparkSession, data_dir: str) -> Warehouse | None:
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.table(FACT_EDUCATION.name).exists() else None


def _star_warehouse(spark: SparkSession, data_dir: str, year: int) -> Warehouse:
    if warehouse := _find_stored_star(spark, data_dir):
        return warehouse
    warehouse = education_warehouse(spark, data_dir)
    load_star(warehouse, [year])
    return warehouse
