"""Staffing and budget planning queries for public schools and LGAs in the reporting year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import lgas, planning, trends
from starhouse.queries._inputs import (
    FIRST_YEAR,
    YEAR,
    current,
    read_staged,
    read_staged_domains,
)
from starhouse.queries.returns import CURRENT_SCHOOL_RETURNS_SQL
from starhouse.queries.schools import FORECAST_ENROLLMENT_SQL
from starhouse.queries.staging import STAGE_REVENUE_SQL

PUBLIC_SCHOOLS_SQL = f"""
SELECT *, (enrollment_total + 24) // 25 AS teachers_needed,
    (enrollment_total + 39) // 40 AS classrooms_needed
FROM ({CURRENT_SCHOOL_RETURNS_SQL})
WHERE year = {YEAR} AND ownership = 'Public' AND enrollment_total > 0"""


def teacher_shortfall(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute public schools' teacher and classroom shortfalls against target ratios, by LGA."""
    return planning.compute_shortfall(_public_schools(spark, data_dir, year))


TEACHER_SHORTFALL_SQL = f"""
SELECT lga, count(*) AS schools,
    sum(if(teachers_total BETWEEN 0 AND teachers_needed, teachers_needed - teachers_total, 0))
        ::BIGINT AS teachers_short,
    sum(if(teachers_total > teachers_needed, teachers_total - teachers_needed, 0))
        ::BIGINT AS teachers_spare,
    sum(if(classrooms BETWEEN 0 AND classrooms_needed, classrooms_needed - classrooms, 0))
        ::BIGINT AS classrooms_short
FROM ({PUBLIC_SCHOOLS_SQL})
GROUP BY lga"""


def teacher_demand(
    spark: SparkSession, data_dir: str, year: int = YEAR, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Estimate how many teachers each LGA must hire for next year's forecast enrollment."""
    forecast_df = trends.project_enrollment(current(spark, data_dir), first_year, year)
    return planning.project_teacher_demand(
        _public_schools(spark, data_dir, year), forecast_df
    )


TEACHER_DEMAND_SQL = f"""
SELECT lga, sum(enrollment_total)::BIGINT AS pupils, sum(expected)::BIGINT AS expected_pupils,
    sum(teachers_total)::BIGINT AS teachers, sum((expected + 24) // 25)::BIGINT AS teachers_needed,
    greatest(teachers_needed - teachers, 0) AS teachers_to_hire
FROM (
    SELECT lga, enrollment_total, teachers_total,
        coalesce(round_even(projected_enrollment, 0)::BIGINT, enrollment_total) AS expected
    FROM ({PUBLIC_SCHOOLS_SQL}) LEFT JOIN ({FORECAST_ENROLLMENT_SQL}) USING (lga, school_name))
WHERE teachers_total >= 0
GROUP BY lga"""


def teacher_transfers(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Propose transfers of surplus teachers to understaffed schools of the same LGA and type."""
    return planning.plan_teacher_transfers(_public_schools(spark, data_dir, year))


TEACHER_TRANSFERS_SQL = f"""
WITH posts AS (
    SELECT lga, school_type, school_name, surplus, unnest(range(abs(surplus)))
    FROM (SELECT *, teachers_total - teachers_needed AS surplus FROM ({PUBLIC_SCHOOLS_SQL}))
    WHERE teachers_total >= 0),
lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY lga, school_type, surplus > 0 ORDER BY abs(surplus) DESC, school_name) AS place
    FROM posts)
SELECT lga, school_type, spare.school_name AS from_school, vacancy.school_name AS to_school,
    count(*) AS teachers_moved
FROM lines spare JOIN lines vacancy USING (lga, school_type, place)
WHERE spare.surplus > 0 AND vacancy.surplus < 0
GROUP BY ALL"""


def apportion_revenue(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Apportion 10% of each LGA's revenue among its public schools by enrollment.

    Uses the largest remainder method so the integer amounts sum exactly to the budget.
    """
    budgets_df = planning.compute_school_budgets(
        read_staged(spark, data_dir, "revenue"), year
    )
    return planning.apportion_budgets(
        _public_schools(spark, data_dir, year), budgets_df
    )


APPORTION_REVENUE_SQL = f"""
WITH budgets AS (
    SELECT lga, sum(total_revenue) // 10 AS budget
    FROM ({STAGE_REVENUE_SQL}) WHERE year = {YEAR} GROUP BY lga),
quotas AS (
    SELECT *, budget * enrollment_total // sum(enrollment_total) OVER area AS whole,
        budget * enrollment_total % sum(enrollment_total) OVER area AS remainder
    FROM ({PUBLIC_SCHOOLS_SQL}) JOIN budgets USING (lga)
    WHERE budget > 0
    WINDOW area AS (PARTITION BY lga))
SELECT lga, school_name, enrollment_total, budget::BIGINT AS lga_budget,
    (whole + if(row_number() OVER (PARTITION BY lga ORDER BY remainder DESC, school_name)
                <= budget - sum(whole) OVER (PARTITION BY lga), 1, 0))::BIGINT AS amount
FROM quotas"""


def capped_grant_allocation(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Allocate the fund at a common per-pupil rate, with a floor and cap on each school's grant."""
    return planning.allocate_capped_grants(_public_schools(spark, data_dir, year))


def equalization_grants(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Allocate a fund worth 5% of total revenue to the LGAs with the lowest revenue per pupil."""
    totals_df = lgas.compute_yearly_totals(
        read_staged_domains(spark, data_dir, "education", "revenue")
    )
    return planning.allocate_equalization_grants(totals_df, year)


def _public_schools(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return planning.filter_public_schools(current(spark, data_dir), year)
