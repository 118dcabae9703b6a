"""Simple exploratory queries, each built around a single relational operation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from starhouse.functions.means import to_hundredths, mean_of_hundredths
from starhouse.functions.numbers import (
    null_if_zero,
    zero_if_null,
    safe_divide,
    round_half_up,
)
from starhouse.functions.periods import MONTH_NAMES, Period
from starhouse.operators.dimensions import with_surrogate_keys
from starhouse.operators.ordering import ascending, descending, top_k
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import PERIOD, read_cleaned, read_landed, read_staged
from starhouse.queries.staging import (
    STAGE_EDUCATION_SQL,
    STAGE_HEALTH_SQL,
    STAGE_REVENUE_SQL,
)
from starhouse.sources.literals import create_literal_df


def enrollment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the enrollment columns from the raw school returns, pruning all others."""
    return read_landed(spark, data_dir).select(
        "year", "lga", "school_name", "enrollment_total"
    )


ENROLLMENT_COLUMNS_SQL = (
    "SELECT year, lga, school_name, enrollment_total FROM education_raw"
)


def facilities_in_warehouse_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw facility columns to the names used in reports."""
    column_mapping = {"lga": "lga_name", "bed_capacity": "beds"}
    return read_landed(spark, data_dir, "health").withColumnsRenamed(column_mapping)


FACILITIES_IN_WAREHOUSE_TERMS_SQL = """
SELECT * RENAME (lga AS lga_name, bed_capacity AS beds) FROM health_raw"""


def classroom_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pupils per classroom and teachers per classroom to the raw school returns."""
    classrooms = col("classrooms")
    return read_landed(spark, data_dir).withColumns(
        {
            "pupils_per_classroom": safe_divide(col("enrollment_total"), classrooms),
            "teachers_per_classroom": safe_divide(col("teachers_total"), classrooms),
        }
    )


CLASSROOM_LOAD_SQL = f"""
SELECT *, {sql.divide_if_positive("enrollment_total", "classrooms")} AS pupils_per_classroom,
    {sql.divide_if_positive("teachers_total", "classrooms")} AS teachers_per_classroom
FROM education_raw"""


def period_revenue(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Filter staged revenue to the reporting period."""
    return read_staged(spark, data_dir, "revenue").filter(
        col("year_month") == period.label
    )


PERIOD_REVENUE_SQL = (
    f"SELECT * FROM ({STAGE_REVENUE_SQL}) WHERE year_month = '{PERIOD.label}'"
)


def independent_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staged health records to private or mission-run hospitals and clinics."""
    is_hospital_or_clinic = col("facility_type").isin("Hospital", "Clinic")
    is_independent = col("ownership").isin("Private", "Mission")
    return read_staged(spark, data_dir, "health").filter(
        is_hospital_or_clinic & is_independent
    )


INDEPENDENT_FACILITIES_SQL = f"""
SELECT * FROM ({STAGE_HEALTH_SQL})
WHERE facility_type IN ('Hospital', 'Clinic') AND ownership IN ('Private', 'Mission')"""


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by LGA, year and quarter using a month-to-quarter lookup table."""
    month_quarters = [(name, index // 3 + 1) for index, name in enumerate(MONTH_NAMES)]
    calendar_df = create_literal_df(spark, month_quarters, "month string, quarter long")
    return (
        read_staged(spark, data_dir, "revenue")
        .join(calendar_df, "month")
        .groupBy("lga", "year", "quarter")
        .agg(F.sum("total_revenue").alias("revenue"))
    )


QUARTERLY_REVENUE_SQL = f"""
SELECT lga, year, (list_position({sql.MONTHS}, month)::BIGINT + 2) // 3 AS quarter,
    sum(total_revenue)::BIGINT AS revenue
FROM ({STAGE_REVENUE_SQL})
WHERE list_contains({sql.MONTHS}, month)
GROUP BY ALL"""


def reporting_lgas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct LGAs in the cleaned school returns."""
    return read_cleaned(spark, data_dir).select("lga").distinct()


REPORTING_LGAS_SQL = f"SELECT DISTINCT lga FROM ({STAGE_EDUCATION_SQL})"


def facility_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of cleaned facility name, type, ownership and LGA."""
    facilities_df = read_cleaned(spark, data_dir, "health")
    return facilities_df.select(
        "facility_name", "facility_type", "ownership", "lga"
    ).distinct()


FACILITY_LIST_SQL = f"""
SELECT DISTINCT facility_name, facility_type, ownership, lga FROM ({STAGE_HEALTH_SQL})"""


def dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility dimension with consecutive, deterministic surrogate keys."""
    return with_surrogate_keys(facility_list(spark, data_dir), "facility_key")


DIM_FACILITY_SQL = f"""
SELECT row_number() OVER (ORDER BY facility_name NULLS LAST, facility_type NULLS LAST,
                                   ownership NULLS LAST, lga NULLS LAST) AS facility_key, *
FROM ({FACILITY_LIST_SQL})"""


def staged_return_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the school returns that remain after staging."""
    return read_staged(spark, data_dir).agg(count("*").alias("row_count"))


STAGED_RETURN_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({STAGE_EDUCATION_SQL})"


def total_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum enrollment across all staged school returns, defaulting to zero."""
    return read_staged(spark, data_dir).agg(
        zero_if_null(F.sum("enrollment_total")).alias("students")
    )


TOTAL_ENROLLMENT_SQL = f"""
SELECT coalesce(sum(enrollment_total), 0)::BIGINT AS students FROM ({STAGE_EDUCATION_SQL})"""


def overall_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean student-teacher ratio across all staged school returns."""
    return read_staged(spark, data_dir).agg(_mean_ratio())


OVERALL_MEAN_RATIO_SQL = f"""
SELECT {sql.mean("student_teacher_ratio")} AS avg_ratio FROM ({STAGE_EDUCATION_SQL})"""


def mean_ratio_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean student-teacher ratio per non-null school type, sorted by type."""
    known_type_df = read_staged(spark, data_dir).dropna(subset="school_type")
    return (
        known_type_df.groupBy("school_type").agg(_mean_ratio()).orderBy("school_type")
    )


MEAN_RATIO_BY_TYPE_SQL = f"""
SELECT school_type, {sql.mean("student_teacher_ratio")} AS avg_ratio
FROM ({STAGE_EDUCATION_SQL})
WHERE school_type IS NOT NULL
GROUP BY school_type
ORDER BY school_type"""


def nurses_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average nurses per doctor by LGA to one decimal, excluding facilities with no doctors."""
    mean = round_half_up(avg(col("nurses") / null_if_zero(col("doctors"))), 1)
    return (
        read_staged(spark, data_dir, "health")
        .groupBy("lga")
        .agg(mean.alias("nurses_per_doctor"))
    )


NURSES_PER_DOCTOR_SQL = f"""
SELECT lga,
    round(avg(nurses / nullif(doctors, 0))::DECIMAL(38, 10), 1)::DOUBLE AS nurses_per_doctor
FROM ({STAGE_HEALTH_SQL})
GROUP BY lga"""


def school_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged returns per non-null school type, sorted by count descending."""
    counts_df = (
        read_staged(spark, data_dir)
        .dropna(subset="school_type")
        .groupBy("school_type")
        .count()
    )
    return counts_df.orderBy(desc("count"), "school_type")


SCHOOL_TYPE_COUNTS_SQL = f"""
SELECT school_type, count(*) AS count FROM ({STAGE_EDUCATION_SQL})
WHERE school_type IS NOT NULL
GROUP BY school_type
ORDER BY count DESC, school_type"""


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by LGA and year; the sum is null if all of the group's totals are null."""
    revenue_df = read_staged(spark, data_dir, "revenue")
    return revenue_df.groupBy("lga", "year").agg(
        F.sum("total_revenue").alias("revenue")
    )


YEARLY_REVENUE_SQL = f"""
SELECT lga, year, sum(total_revenue)::BIGINT AS revenue FROM ({STAGE_REVENUE_SQL}) GROUP BY ALL"""


def richest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort yearly revenue in descending order, nulls first."""
    sort_columns = [*descending("revenue"), *ascending("lga", "year")]
    return yearly_revenue(spark, data_dir).orderBy(sort_columns)


RICHEST_FIRST_SQL = f"""
{YEARLY_REVENUE_SQL}
ORDER BY revenue DESC NULLS FIRST, lga NULLS LAST, year NULLS LAST"""


def poorest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort yearly revenue in ascending order, nulls last."""
    return yearly_revenue(spark, data_dir).orderBy(ascending("revenue", "lga", "year"))


POOREST_FIRST_SQL = f"""
{YEARLY_REVENUE_SQL}
ORDER BY revenue NULLS LAST, lga NULLS LAST, year NULLS LAST"""


def top_revenues(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the ``top`` highest yearly revenues, with nulls ranked first."""
    return top_k(yearly_revenue(spark, data_dir), "revenue", top)


TOP_REVENUES_SQL = f"{RICHEST_FIRST_SQL} LIMIT 5"


def _mean_ratio() -> Column:
    ratio_col = "student_teacher_ratio"
    return mean_of_hundredths(F.sum(to_hundredths(ratio_col)), count(ratio_col)).alias(
        "avg_ratio"
    )
