"""School comparison and year-over-year trend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import estimates, schools, trends
from starhouse.analytics.names import group_school_spellings
from starhouse.plans.dashboard import refresh_school_counts
from starhouse.queries._inputs import (
    FIRST_YEAR,
    YEAR,
    read_cleaned,
    current,
    read_landed,
    read_staged,
)
from starhouse.queries._sql import divide_if_positive
from starhouse.queries.returns import CURRENT_SCHOOL_RETURNS_SQL
from starhouse.sources.warehouse import Warehouse

REPORTING_YEARS_SQL = f"""
FROM ({CURRENT_SCHOOL_RETURNS_SQL}) WHERE year BETWEEN {FIRST_YEAR} AND {YEAR}"""


def worst_staffed_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five schools with the highest student-teacher ratio per LGA and year."""
    return schools.find_worst_staffed_schools(current(spark, data_dir))


WORST_STAFFED_SCHOOLS_SQL = f"""
SELECT lga, year,
    row_number() OVER (
        PARTITION BY lga, year
        ORDER BY student_teacher_ratio DESC, enrollment_total DESC, school_name) AS place,
    school_name, enrollment_total, teachers_total, student_teacher_ratio
FROM ({CURRENT_SCHOOL_RETURNS_SQL})
WHERE student_teacher_ratio IS NOT NULL
QUALIFY place <= 5"""


def rank_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by student-teacher ratio for each year, both overall and within their LGA."""
    return schools.rank_by_ratio(current(spark, data_dir))


RANK_SCHOOLS_SQL = f"""
SELECT lga, school_name, year, student_teacher_ratio,
    rank() OVER (PARTITION BY year ORDER BY student_teacher_ratio DESC) AS overall_rank,
    rank() OVER (PARTITION BY lga, year ORDER BY student_teacher_ratio DESC) AS lga_rank,
    100 * count(*) OVER (PARTITION BY year ORDER BY student_teacher_ratio)
        / count(*) OVER (PARTITION BY year) AS percentile
FROM ({CURRENT_SCHOOL_RETURNS_SQL})
WHERE student_teacher_ratio IS NOT NULL"""


def enrollment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment outliers among schools of the same type, LGA and year."""
    return schools.find_enrollment_outliers(current(spark, data_dir))


FIND_ENROLLMENT_OUTLIERS_SQL = f"""
SELECT *, median(abs(enrollment_total - peer_median))
    OVER (PARTITION BY lga, year, school_type) AS peer_deviation
FROM (
    SELECT lga, school_name, year, school_type, enrollment_total,
        count(*) OVER peers AS peer_count, median(enrollment_total) OVER peers AS peer_median
    FROM ({CURRENT_SCHOOL_RETURNS_SQL})
    WHERE enrollment_total IS NOT NULL
    WINDOW peers AS (PARTITION BY lga, year, school_type))
QUALIFY peer_count >= 8 AND peer_deviation > 0
    AND abs(enrollment_total - peer_median) > 5 * peer_deviation"""


def gender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender parity index and female teacher share by LGA, year and school type."""
    return schools.compute_gender_parity(current(spark, data_dir))


GENDER_PARITY_SQL = f"""
SELECT lga, year, school_type, girls, boys, {divide_if_positive("girls", "boys")} AS parity_index,
    girls_only, boys_only, {divide_if_positive("100 * women", "women + men")} AS women_teacher_pct
FROM (
    SELECT lga, year, school_type,
        sum(enrollment_female)::BIGINT AS girls, sum(enrollment_male)::BIGINT AS boys,
        count(*) FILTER (enrollment_female > 0 AND enrollment_male = 0) AS girls_only,
        count(*) FILTER (enrollment_male > 0 AND enrollment_female = 0) AS boys_only,
        sum(teachers_female) FILTER (teachers_female >= 0 AND teachers_male >= 0) AS women,
        sum(teachers_male) FILTER (teachers_female >= 0 AND teachers_male >= 0) AS men
    FROM ({CURRENT_SCHOOL_RETURNS_SQL})
    WHERE enrollment_female >= 0 AND enrollment_male >= 0
    GROUP BY ALL)"""


def enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year enrollment growth per LGA, both overall and like-for-like."""
    return trends.compute_enrollment_growth(current(spark, data_dir))


ENROLLMENT_GROWTH_SQL = f"""
WITH returns AS (FROM ({CURRENT_SCHOOL_RETURNS_SQL}) WHERE enrollment_total IS NOT NULL),
totals AS (SELECT lga, year, sum(enrollment_total)::BIGINT AS pupils FROM returns GROUP BY ALL),
previous AS (SELECT lga, year + 1 AS year, pupils AS previous_pupils FROM totals),
matched AS (
    SELECT a.lga, a.year, count(*) AS schools,
        sum(a.enrollment_total) AS later, sum(b.enrollment_total) AS earlier
    FROM returns a JOIN returns b
      ON a.lga = b.lga AND a.school_name = b.school_name AND a.year = b.year + 1
    GROUP BY ALL)
SELECT lga, year, pupils, previous_pupils,
    {divide_if_positive("100 * (pupils - previous_pupils)", "previous_pupils")} AS growth_pct,
    coalesce(schools, 0) AS matched_schools,
    {divide_if_positive("100 * (later - earlier)", "earlier")} AS matched_growth_pct
FROM totals LEFT JOIN previous USING (lga, year) LEFT JOIN matched USING (lga, year)"""


def school_turnover(
    spark: SparkSession, data_dir: str, year: int = YEAR, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count schools that continued, started, resumed or stopped reporting, per LGA and year."""
    return trends.compute_school_turnover(current(spark, data_dir), first_year, year)


SCHOOL_TURNOVER_SQL = f"""
WITH schools AS (
    SELECT lga, list(year) AS years, min(year) AS first_year
    FROM ({REPORTING_YEARS_SQL}) GROUP BY lga, school_name),
states AS (
    SELECT *, list_contains(years, year) AS now, list_contains(years, year - 1) AS earlier
    FROM (SELECT *, unnest(range({FIRST_YEAR + 1}, {YEAR + 1})) AS year FROM schools))
SELECT lga, year, count(*) FILTER (now AND earlier) AS continuing,
    count(*) FILTER (year = first_year) AS appeared,
    count(*) FILTER (now AND NOT earlier AND year > first_year) AS resumed,
    count(*) FILTER (earlier AND NOT now) AS silent
FROM states
WHERE now OR earlier
GROUP BY lga, year"""


def forward_fill_returns(
    spark: SparkSession, data_dir: str, year: int = YEAR, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Build a continuous yearly series for each school by forward-filling missing values."""
    return trends.forward_fill_years(current(spark, data_dir), first_year, year)


FORWARD_FILL_RETURNS_SQL = f"""
WITH returns AS ({REPORTING_YEARS_SQL}),
calendar AS (
    SELECT lga, school_name, unnest(range(min(year), max(year) + 1)) AS year
    FROM returns GROUP BY lga, school_name)
SELECT lga, school_name, year, source_file IS NOT NULL AS reported,
    last_value(enrollment_total IGNORE NULLS) OVER school AS enrollment_total,
    last_value(teachers_total IGNORE NULLS) OVER school AS teachers_total,
    last_value(classrooms IGNORE NULLS) OVER school AS classrooms
FROM calendar LEFT JOIN returns USING (lga, school_name, year)
WINDOW school AS (PARTITION BY lga, school_name ORDER BY year)"""


def forecast_enrollment(
    spark: SparkSession, data_dir: str, year: int = YEAR, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Fit a linear trend for each school and forecast next year's enrollment."""
    return trends.project_enrollment(current(spark, data_dir), first_year, year)


FORECAST_ENROLLMENT_SQL = f"""
WITH sums AS (
    SELECT lga, school_name, count(*) AS n,
        sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM (SELECT *, year - {YEAR + 1} AS x, enrollment_total AS y FROM ({REPORTING_YEARS_SQL}))
    WHERE y > 0
    GROUP BY ALL)
SELECT lga, school_name, n AS years_used,
    (n * sxy - sx * sy) / (n * sxx - sx * sx) AS yearly_change,
    greatest((sy * sxx - sx * sxy) / (n * sxx - sx * sx), 0) AS projected_enrollment
FROM sums
WHERE n >= 3"""


def cluster_school_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of school names within each LGA."""
    return group_school_spellings(read_landed(spark, data_dir))


def approx_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct school counts by LGA, by year and overall from stored sketches."""
    return refresh_school_counts(
        Warehouse.scratch(spark), read_cleaned(spark, data_dir)
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student-teacher ratio quantiles to show the spread that dashboard means omit."""
    return estimates.estimate_ratio_quantiles(read_staged(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, year: int = YEAR, seed: int = 0
) -> DataFrame:
    """Draw a reproducible weighted sample of schools to inspect, stratified by LGA and ownership."""
    return estimates.sample_schools_for_inspection(
        current(spark, data_dir), year, seed=seed
    )
