"""Jobs that deduplicate resubmitted school returns, apply corrections and track history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starhouse.analytics.planning import teachers_short
from starhouse.analytics.schools import with_overall_rank
from starhouse.operators import returns as operators
from starhouse.operators.audits import validate_source_files, find_duplicate_files
from starhouse.operators.joins import null_safe_join, union_by_name
from starhouse.plans import layers, restatement, returns
from starhouse.plans.education import STAGING
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import YEAR, current, read_landed
from starhouse.queries.quality import (
    FIND_DUPLICATE_FILES_SQL,
    VALIDATE_AND_STAGE_FILES_SQL,
)
from starhouse.queries.staging import STAGE_EDUCATION_SQL
from starhouse.schemas import EDUCATION, INDICATOR_COLUMNS, RETURN_FIELDS, RETURN_KEY
from starhouse.session import run_concurrently
from starhouse.sources.extracts import read_extract
from starhouse.sources.warehouse import Warehouse

_RETURN_COLUMNS = (*EDUCATION.names, *INDICATOR_COLUMNS)
_RESTATED_COLUMNS = (
    "school_name",
    "school_type",
    "ownership",
    "year",
    "enrollment_total",
    "teachers_total",
    "student_teacher_ratio",
    "submission_id",
)

CLEAN_CORRECTIONS_SQL = sql.with_indicators(
    sql.cleaned_returns("SELECT DISTINCT * FROM education_corrections")
)
KEYED_CORRECTIONS_SQL = f"""
FROM ({CLEAN_CORRECTIONS_SQL}) WHERE lga <> '' AND school_name <> '' AND year IS NOT NULL"""
LATEST_CORRECTIONS_SQL = f"""
FROM ({KEYED_CORRECTIONS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY lga, school_name, year ORDER BY submitted_at DESC, submission_id DESC) = 1"""


def current_school_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one cleaned return per school and year, taken from the latest source file."""
    return current(spark, data_dir)


CURRENT_SCHOOL_RETURNS_SQL = f"""
SELECT * FROM ({STAGE_EDUCATION_SQL})
WHERE lga <> '' AND school_name <> '' AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lga, school_name, year
    ORDER BY source_file DESC, {", ".join(f"{c} DESC NULLS LAST" for c in RETURN_FIELDS)}) = 1"""


def impute_school_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts in the current returns where they can be derived from other counts."""
    return operators.fill_missing_counts(current(spark, data_dir))


_IMPUTED_COUNTS_SQL = ", ".join(f"""
    coalesce({p}_total, if({p}_male >= 0 AND {p}_female >= 0, {p}_male + {p}_female, NULL))
        AS {p}_total,
    coalesce({p}_male, if({p}_female BETWEEN 0 AND {p}_total, {p}_total - {p}_female, NULL))
        AS {p}_male,
    coalesce({p}_female, if({p}_male BETWEEN 0 AND {p}_total, {p}_total - {p}_male, NULL))
        AS {p}_female""" for p in ("enrollment", "teachers"))

IMPUTE_SCHOOL_RETURNS_SQL = f"""
WITH completed AS (
    SELECT * EXCLUDE ({", ".join(INDICATOR_COLUMNS)}) REPLACE ({_IMPUTED_COUNTS_SQL}),
        list_count([{sql.COUNT_LIST}]) AS given
    FROM ({CURRENT_SCHOOL_RETURNS_SQL}))
SELECT * EXCLUDE (given), list_count([{sql.COUNT_LIST}]) - given AS filled_counts
FROM ({sql.with_indicators("FROM completed")})"""


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current returns, upsert the corrections, and return the table with outcomes."""
    warehouse = Warehouse.scratch(spark)
    returns.store_current_returns(warehouse, read_landed(spark, data_dir))
    returns.merge_corrections(
        warehouse, read_extract(spark, data_dir, "education_corrections")
    )
    merged_df = warehouse.read(returns.CURRENT_RETURNS)
    return merged_df.select(*_RETURN_COLUMNS, "submission_id", "outcome")


MERGE_CORRECTIONS_SQL = f"""
WITH target AS ({CURRENT_SCHOOL_RETURNS_SQL}), latest AS ({LATEST_CORRECTIONS_SQL})
SELECT {", ".join(_RETURN_COLUMNS)}, NULL::BIGINT AS submission_id, 'kept' AS outcome
FROM target ANTI JOIN latest USING (lga, school_name, year)
UNION ALL
SELECT {", ".join(_RETURN_COLUMNS)}, submission_id, 'updated'
FROM latest SEMI JOIN target USING (lga, school_name, year)
UNION ALL
SELECT {", ".join(_RETURN_COLUMNS)}, submission_id, 'inserted'
FROM latest ANTI JOIN target USING (lga, school_name, year)"""


def restate_education_star(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Load the current returns into a star schema and upsert the corrections.

    Returns the fact joined to its dimensions, with each school's updated rank and teacher shortage.
    """
    warehouse = Warehouse.scratch(spark)
    restatement.load_returns(warehouse, current(spark, data_dir, by_school=True))
    restatement.upsert_corrections(
        warehouse, read_extract(spark, data_dir, "education_corrections")
    )
    ranked_df = with_overall_rank(restatement.read_returns(warehouse))
    teacher_shortage = teachers_short(year).alias("teachers_short")
    return ranked_df.select(
        "school_key", "lga_name", *_RESTATED_COLUMNS, "overall_rank", teacher_shortage
    )


# Omits school surrogate keys, because each depends on which load first inserted the school.
RESTATED_STAR_WITHOUT_KEYS_SQL = f"""
SELECT lga AS lga_name, {", ".join(_RESTATED_COLUMNS)},
    CASE WHEN student_teacher_ratio IS NOT NULL THEN
        rank() OVER (PARTITION BY year ORDER BY student_teacher_ratio DESC NULLS LAST)
    END AS overall_rank,
    CASE WHEN year = {YEAR} AND ownership = 'Public' AND enrollment_total > 0
        AND teachers_total >= 0
        THEN greatest((enrollment_total + 24) // 25 - teachers_total, 0) END AS teachers_short
FROM ({MERGE_CORRECTIONS_SQL})
WHERE length(lga) <= 50"""


def roll_back_source_files(
    spark: SparkSession, data_dir: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Roll back source files from a warehouse and report the outcome for each current return.

    ``files_df`` lists the files by ``source_file``. It defaults to duplicate files and files with
    a null or overlong LGA. Each return is kept, restored from another file, or removed.
    """
    warehouse = Warehouse.scratch(spark)
    raw_df = layers.land_domains(
        warehouse, {"education": read_landed(spark, data_dir)}
    )["education"]
    steps = {
        "staged": lambda: layers.rebuild_staging(warehouse, "education"),
        "current": lambda: returns.store_current_returns(warehouse),
    }
    run_concurrently(spark, steps)
    if files_df is None:
        rejected_df = validate_source_files(warehouse.read(STAGING)).filter(
            ~col("accepted")
        )
        files_df = union_by_name([rejected_df, find_duplicate_files(raw_df)])
    before_df = warehouse.read(returns.CURRENT_RETURNS).withColumnRenamed(
        "source_file", "earlier"
    )

    returns.withdraw_files(warehouse, files_df)

    current_file = col("source_file")
    is_unchanged = col("source_file").eqNullSafe(col("earlier"))
    after_df = warehouse.read(returns.CURRENT_RETURNS)
    outcome = (
        when(is_unchanged, "kept")
        .when(current_file.isNull(), "removed")
        .otherwise("restored")
    )
    return null_safe_join(
        before_df.select(*RETURN_KEY, "earlier"), after_df, RETURN_KEY, "left"
    ).select(
        *RETURN_KEY,
        outcome.alias("outcome"),
        when(~is_unchanged, col("earlier")).alias("withdrawn_file"),
        "source_file",
        "enrollment_total",
        "teachers_total",
    )


ROLL_BACK_SOURCE_FILES_SQL = f"""
WITH withdrawn AS (
    SELECT source_file FROM ({VALIDATE_AND_STAGE_FILES_SQL}) WHERE NOT accepted
    UNION SELECT source_file FROM ({FIND_DUPLICATE_FILES_SQL})),
remaining AS (FROM education_raw ANTI JOIN withdrawn USING (source_file))
SELECT lga, school_name, year,
    CASE WHEN withdrawn.source_file IS NULL THEN 'kept'
         WHEN now.source_file IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
    withdrawn.source_file AS withdrawn_file,
    now.source_file, now.enrollment_total, now.teachers_total
FROM ({CURRENT_SCHOOL_RETURNS_SQL}) before
LEFT JOIN withdrawn ON before.source_file = withdrawn.source_file
LEFT JOIN ({CURRENT_SCHOOL_RETURNS_SQL.replace("education_raw", "remaining")}) now
    USING (lga, school_name, year)"""


def correction_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of every field changed by a correction, with its old and new values."""
    corrections_df = read_extract(spark, data_dir, "education_corrections")
    return operators.change_log(read_landed(spark, data_dir), corrections_df)


CORRECTION_CHANGE_LOG_SQL = f"""
WITH cells AS (
    SELECT submission_id, submitted_at, lga, school_name, year,
        unnest({list(RETURN_FIELDS)}) AS field_name,
        unnest([{", ".join(f"{c}::VARCHAR" for c in RETURN_FIELDS)}]) AS new_value
    FROM (({KEYED_CORRECTIONS_SQL}) UNION ALL BY NAME ({CURRENT_SCHOOL_RETURNS_SQL})))
SELECT submission_id, field_name, lga, school_name, year,
    lag(new_value) OVER (PARTITION BY lga, school_name, year, field_name
                         ORDER BY submitted_at NULLS FIRST, submission_id) AS old_value,
    new_value
FROM cells
QUALIFY submission_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare student and teacher totals per LGA and year before and after corrections.

    Used to restate reports.
    """
    corrections_df = read_extract(spark, data_dir, "education_corrections")
    return operators.correction_impact(current(spark, data_dir), corrections_df)


CORRECTION_IMPACT_SQL = f"""
WITH landed AS (
    SELECT lga, year, sum(enrollment_total) AS pupils, sum(teachers_total) AS teachers
    FROM ({CURRENT_SCHOOL_RETURNS_SQL}) GROUP BY ALL),
merged AS (
    SELECT lga, year, sum(enrollment_total) AS pupils, sum(teachers_total) AS teachers,
        count(*) FILTER (outcome = 'updated') AS updated_returns,
        count(*) FILTER (outcome = 'inserted') AS inserted_returns
    FROM ({MERGE_CORRECTIONS_SQL}) GROUP BY ALL)
SELECT lga, year, updated_returns, inserted_returns,
    coalesce(landed.pupils, 0)::BIGINT AS pupils_before,
    coalesce(merged.pupils, 0)::BIGINT AS pupils_after,
    coalesce(landed.teachers, 0)::BIGINT AS teachers_before,
    coalesce(merged.teachers, 0)::BIGINT AS teachers_after
FROM merged LEFT JOIN landed USING (lga, year)
WHERE updated_returns + inserted_returns > 0"""


def school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each school's type and ownership."""
    warehouse = Warehouse.scratch(spark)
    returns.store_school_history(warehouse, current(spark, data_dir))
    return warehouse.read(returns.SCHOOL_HISTORY)


SCHOOL_HISTORY_SQL = f"""
WITH runs AS (
    SELECT lga, school_name, school_type, ownership, min(year) AS valid_from, count(*) AS returns
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY lga, school_name ORDER BY year)
            - row_number() OVER (PARTITION BY lga, school_name, school_type, ownership
                                 ORDER BY year) AS run
        FROM ({CURRENT_SCHOOL_RETURNS_SQL}))
    GROUP BY lga, school_name, school_type, ownership, run)
SELECT lga, school_name, row_number() OVER school AS version_no, school_type, ownership, valid_from,
    lead(valid_from) OVER school AS valid_to, lead(valid_from) OVER school IS NULL AS is_current,
    returns AS return_count
FROM runs
WINDOW school AS (PARTITION BY lga, school_name ORDER BY valid_from)"""
