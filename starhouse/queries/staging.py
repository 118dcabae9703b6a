"""Jobs that clean raw data and load the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import staging
from starhouse.plans import layers
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import read_landed, read_staged
from starhouse.schemas import INDICATOR_COLUMNS, RETURN_KEY
from starhouse.sources.warehouse import Warehouse


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the raw school returns."""
    return read_landed(spark, data_dir).distinct()


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM education_raw"


def clean_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate school returns, trim text columns and convert LGA names to title case."""
    return staging.clean_and_deduplicate(read_landed(spark, data_dir))


CLEAN_EDUCATION_SQL = sql.cleaned_returns(DEDUP_ROWS_SQL)


def stage_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the education staging table: cleaned returns with three indicators."""
    return _rebuild_staging_table(spark, data_dir, "education")


STAGE_EDUCATION_SQL = sql.with_indicators(CLEAN_EDUCATION_SQL)


def education_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each staged return's student-teacher ratio and female student and teacher shares."""
    return read_staged(spark, data_dir).select(*RETURN_KEY, *INDICATOR_COLUMNS)


EDUCATION_KPIS_SQL = f"""
SELECT lga, school_name, year, student_teacher_ratio, female_enrollment_pct, female_teacher_pct
FROM ({STAGE_EDUCATION_SQL})"""


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the health staging table: cleaned facility returns with their total staff."""
    return _rebuild_staging_table(spark, data_dir, "health")


STAGE_HEALTH_SQL = f"""
SELECT * REPLACE (
        {sql.proper_name("lga")} AS lga,
        {sql.stripped("facility_name")} AS facility_name,
        {sql.stripped("facility_type")} AS facility_type,
        {sql.stripped("ownership")} AS ownership),
    coalesce(doctors, 0) + coalesce(nurses, 0) AS health_staff
FROM (SELECT DISTINCT * FROM health_raw)"""


def stage_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the revenue staging table: cleaned monthly figures with their reporting period."""
    return _rebuild_staging_table(spark, data_dir, "revenue")


STAGE_REVENUE_SQL = f"""
SELECT *,
    CASE WHEN year BETWEEN 1000 AND 9999 AND list_contains({sql.MONTHS}, month)
         THEN printf('%d-%02d', year, list_position({sql.MONTHS}, month)) END AS year_month
FROM (
    SELECT * REPLACE ({sql.proper_name("lga")} AS lga, {sql.proper_name("month")} AS month)
    FROM (SELECT DISTINCT * FROM revenue_raw))"""


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of staged school returns to spot-check a load."""
    return staging.preview_education(read_landed(spark, data_dir))


STAGING_PREVIEW_SQL = f"""
SELECT lga, school_name, enrollment_total, student_teacher_ratio, female_enrollment_pct
FROM ({STAGE_EDUCATION_SQL})
ORDER BY ALL NULLS LAST
LIMIT 5"""


def revenue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of staged revenue to spot-check a load."""
    columns = (
        "lga",
        "year_month",
        "igr_collected",
        "federal_allocation",
        "total_revenue",
    )
    return staging.preview(read_staged(spark, data_dir, "revenue"), columns)


REVENUE_PREVIEW_SQL = f"""
SELECT lga, year_month, igr_collected, federal_allocation, total_revenue
FROM ({STAGE_REVENUE_SQL})
ORDER BY ALL NULLS LAST
LIMIT 5"""


def _rebuild_staging_table(
    spark: SparkSession, data_dir: str, domain: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    layers.rebuild_staging(warehouse, domain, read_landed(spark, data_dir, domain))
    return warehouse.read(layers.staging_table(domain))
