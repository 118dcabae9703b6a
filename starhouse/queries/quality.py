"""Data quality checks and audits for the education, health and revenue domains."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starhouse.operators import audits, checks
from starhouse.operators.dimensions import school_members
from starhouse.operators.joins import union_by_name
from starhouse.plans.education import stage_or_quarantine_files
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import (
    YEAR,
    read_cleaned,
    read_landed,
    read_staged,
    read_staged_domains,
)
from starhouse.queries.staging import (
    STAGE_EDUCATION_SQL,
    STAGE_HEALTH_SQL,
    STAGE_REVENUE_SQL,
)
from starhouse.schemas import DOMAIN_ITEM_COLUMNS, LGA_WIDTH, MONTH_WIDTH
from starhouse.sources.extracts import EXTRACT_SCHEMAS, read_domains, read_extract
from starhouse.sources.warehouse import Warehouse

RAW_KEYS_SQL = """
SELECT 'education' AS domain, lga, 'school_name' AS item_column, school_name AS item, year
FROM education_raw
UNION ALL SELECT 'health', lga, 'facility_name', facility_name, year FROM health_raw
UNION ALL SELECT 'revenue', lga, 'month', month, year FROM revenue_raw"""

STAGED_KEYS_SQL = f"""
SELECT 'education' AS domain, lga, school_name AS item, year FROM ({STAGE_EDUCATION_SQL})
UNION ALL SELECT 'health', lga, facility_name, year FROM ({STAGE_HEALTH_SQL})
UNION ALL SELECT 'revenue', lga, month, year FROM ({STAGE_REVENUE_SQL})"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, distinct values, range, length and whitespace padding."""
    return union_by_name(
        audits.profile_columns(df).select(lit(f"{domain}_raw").alias("table_name"), "*")
        for domain, df in read_domains(spark, data_dir).items()
    )


_NUMBER_PROFILE = "min(v), max(v), NULL::BIGINT, NULL::BIGINT"
_TEXT_PROFILE = f"""
    NULL::BIGINT AS min_value, NULL::BIGINT AS max_value, max(length(v)) AS max_length,
    count(*) FILTER (v <> {sql.stripped("v")}) AS padded_count"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
    count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
    {_TEXT_PROFILE if column.dataType.typeName() == "string" else _NUMBER_PROFILE}
FROM (SELECT {column.name} AS v FROM {table})"""
    for table in ("education_raw", "health_raw", "revenue_raw")
    for column in EXTRACT_SCHEMAS[table]
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that are still duplicated after staging."""

    def check_domain(domain: str, df: DataFrame) -> DataFrame:
        return checks.find_duplicate_keys(
            df, ["lga", DOMAIN_ITEM_COLUMNS[domain], "year"]
        )

    return _check_all_domains(read_staged_domains(spark, data_dir), check_domain)


CHECK_UNIQUE_SQL = f"""
SELECT domain, lga, item, year, count(*) AS row_count
FROM ({STAGED_KEYS_SQL})
WHERE lga IS NOT NULL AND item IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows with a null in any natural key column."""

    def check_domain(domain: str, df: DataFrame) -> DataFrame:
        key_columns = ["lga", DOMAIN_ITEM_COLUMNS[domain], "year"]
        return checks.find_missing_values(df, key_columns).select(
            "column_name", *key_columns
        )

    return _check_all_domains(read_domains(spark, data_dir), check_domain)


CHECK_NOT_NULL_SQL = f"""
WITH raw AS ({RAW_KEYS_SQL})
SELECT domain, 'lga' AS column_name, lga, item, year FROM raw WHERE lga IS NULL
UNION ALL SELECT domain, item_column, lga, item, year FROM raw WHERE item IS NULL
UNION ALL SELECT domain, 'year', lga, item, year FROM raw WHERE year IS NULL"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find LGAs in staged rows that are missing from the LGA register."""
    register_df = read_extract(spark, data_dir, "lga_register")

    def check_domain(_: str, df: DataFrame) -> DataFrame:
        return checks.find_orphan_keys(df, "lga", register_df, "lga_name")

    return _check_all_domains(read_staged_domains(spark, data_dir), check_domain)


CHECK_FOREIGN_KEY_SQL = f"""
SELECT domain, lga, count(*) AS row_count
FROM ({STAGED_KEYS_SQL})
WHERE lga IS NOT NULL AND lga NOT IN (SELECT lga_name FROM lga_register)
GROUP BY ALL"""


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw LGA and month names that exceed the warehouse's column length limits."""
    max_lengths = {"lga": LGA_WIDTH, "month": MONTH_WIDTH}

    def check_domain(_: str, df: DataFrame) -> DataFrame:
        return checks.find_overlong_values(
            df, {c: max_lengths[c] for c in df.columns if c in max_lengths}
        )

    return _check_all_domains(read_domains(spark, data_dir), check_domain)


CHECK_LENGTH_SQL = f"""
SELECT domain, column_name, bad_value, length(bad_value) AS value_length, max_length,
    count(*) AS row_count
FROM (
    SELECT domain, 'lga' AS column_name, lga AS bad_value, 50::BIGINT AS max_length
    FROM ({RAW_KEYS_SQL})
    UNION ALL SELECT 'revenue', 'month', month, 20 FROM revenue_raw)
WHERE length(bad_value) > max_length
GROUP BY ALL"""


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose reported total differs from the sum of its components."""

    def check_domain(domain: str, df: DataFrame) -> DataFrame:
        key_columns = ("lga", DOMAIN_ITEM_COLUMNS[domain], "year")
        mismatched_df = checks.find_mismatched_totals(df)
        return mismatched_df.select(
            "total_column", *key_columns, "reported", "parts_sum", "difference"
        )

    domain_dfs = read_staged_domains(spark, data_dir, "education", "revenue")
    return _check_all_domains(domain_dfs, check_domain).drop("domain")


CHECK_TOTALS_SQL = f"""
WITH education AS ({STAGE_EDUCATION_SQL})
SELECT *, reported - parts_sum AS difference
FROM (
    SELECT 'enrollment_total' AS total_column, lga, school_name AS item, year,
        enrollment_total AS reported, enrollment_male + enrollment_female AS parts_sum
    FROM education
    UNION ALL
    SELECT 'teachers_total', lga, school_name, year, teachers_total, teachers_male + teachers_female
    FROM education
    UNION ALL
    SELECT 'total_revenue', lga, month, year, total_revenue, igr_collected + federal_allocation
    FROM ({STAGE_REVENUE_SQL}))
WHERE reported <> parts_sum"""


def validate_and_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine each source file as a whole and return per-file validation results."""
    return stage_or_quarantine_files(
        Warehouse.scratch(spark), read_staged(spark, data_dir)
    )


VALIDATE_AND_STAGE_FILES_SQL = f"""
SELECT *, null_lga = 0 AND long_lga = 0 AS accepted, if(accepted, staged_rows, 0) AS loaded_rows
FROM (
    SELECT source_file, count(*) AS staged_rows, count(*) FILTER (lga IS NULL) AS null_lga,
        count(*) FILTER (length(lga) > 50) AS long_lga
    FROM ({STAGE_EDUCATION_SQL})
    GROUP BY source_file)"""


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per source file to identify submitters that need support."""
    return audits.compute_delivery_quality(read_landed(spark, data_dir))


SOURCE_FILE_QUALITY_SQL = f"""
WITH faults AS (
    SELECT source_file, copies,
        NOT coalesce({sql.stripped("lga")} <> '' AND {sql.stripped("school_name")} <> ''
                     AND year IS NOT NULL, false) AS lacks_key,
        coalesce(lga <> {sql.proper_name("lga")} OR school_name <> {sql.stripped("school_name")}
                 OR school_type <> {sql.stripped("school_type")}
                 OR ownership <> {sql.stripped("ownership")}, false) AS is_untidy,
        list_count([{sql.COUNT_LIST}]) < 7 AS lacks_count,
        coalesce(least({sql.COUNT_LIST}) < 0, false) AS is_negative,
        coalesce(enrollment_total <> enrollment_male + enrollment_female
                 OR teachers_total <> teachers_male + teachers_female, false) AS is_unbalanced
    FROM (SELECT *, count(*) AS copies FROM education_raw GROUP BY ALL))
SELECT source_file, count(*) AS returns, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (lacks_key) AS unkeyed, count(*) FILTER (is_untidy) AS untidy_text,
    count(*) FILTER (lacks_count) AS missing_counts,
    count(*) FILTER (is_negative) AS negative_counts,
    count(*) FILTER (is_unbalanced) AS unbalanced_totals,
    100 * count(*) FILTER (
        NOT (lacks_key OR is_untidy OR lacks_count OR is_negative OR is_unbalanced)
    ) / count(*) AS sound_pct
FROM faults
GROUP BY source_file"""


def find_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files ingested under a different name, which staging does not deduplicate."""
    return audits.find_duplicate_files(read_landed(spark, data_dir))


FIND_DUPLICATE_FILES_SQL = f"""
WITH files AS (
    SELECT source_file, list_sort(list(DISTINCT to_json(struct_pack(
        lga, school_name, school_type, ownership, {sql.COUNT_LIST}, year))::VARCHAR)) AS content
    FROM education_raw
    GROUP BY source_file)
SELECT source_file, min(source_file) OVER (PARTITION BY content) AS original_file,
    len(content) AS distinct_rows
FROM files
QUALIFY source_file <> original_file"""


def find_ambiguous_school_names(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find school names that match multiple dimension rows and measure the fact table fan-out."""
    returns_df = read_staged(spark, data_dir).filter(col("year") == year)
    return audits.find_duplicate_school_names(
        returns_df, school_members(read_cleaned(spark, data_dir))
    )


FIND_AMBIGUOUS_SCHOOL_NAMES_SQL = f"""
SELECT school_name, school_count, lga_count, staged_rows, staged_rows * school_count AS fact_rows,
    ((school_count - 1) * students)::BIGINT AS excess_students
FROM (
    SELECT school_name, count(DISTINCT [school_type, ownership, lga]) AS school_count,
        count(DISTINCT [lga]) AS lga_count, count(*) FILTER (year = {YEAR}) AS staged_rows,
        coalesce(sum(enrollment_total) FILTER (year = {YEAR}), 0) AS students
    FROM ({STAGE_EDUCATION_SQL})
    GROUP BY school_name)
WHERE school_count > 1"""


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out and row loss from joining the three unaggregated domains on LGA alone."""
    return audits.measure_domain_fanout(read_domains(spark, data_dir))


JOIN_FANOUT_AUDIT_SQL = """
WITH areas AS (
    SELECT lga, coalesce(e, 0) AS education_rows, coalesce(h, 0) AS health_rows,
        coalesce(r, 0) AS revenue_rows, coalesce(pupils, 0)::BIGINT AS students
    FROM (SELECT lga, count(*) AS e, sum(enrollment_total) AS pupils FROM education_raw GROUP BY 1)
    FULL JOIN (SELECT lga, count(*) AS h FROM health_raw GROUP BY 1) USING (lga)
    FULL JOIN (SELECT lga, count(*) AS r FROM revenue_raw GROUP BY 1) USING (lga))
SELECT lga, education_rows, health_rows, revenue_rows,
    education_rows * health_rows * revenue_rows AS joined_rows, joined_rows = 0 AS is_lost,
    students, students * health_rows * revenue_rows AS joined_students
FROM areas
WHERE lga IS NOT NULL"""


def _check_all_domains(
    domain_dfs: Mapping[str, DataFrame],
    check_domain: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Union a check's results across domains, renaming school, facility or month to ``item``."""
    return union_by_name(
        check_domain(domain, df)
        .withColumnRenamed(DOMAIN_ITEM_COLUMNS[domain], "item")
        .select(lit(domain).alias("domain"), "*")
        for domain, df in domain_dfs.items()
    )
