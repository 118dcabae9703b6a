"""Jobs that build and extend the education star schema and its individual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starhouse.functions.numbers import zero_if_null
from starhouse.operators import csv_records, dimensions, facts
from starhouse.operators.audits import count_education_build_rows
from starhouse.operators.joins import broadcast_if_small
from starhouse.plans import education, layers
from starhouse.plans.dashboard import read_school_view
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import (
    YEAR,
    read_cleaned,
    restore_delivered_files,
    education_warehouse,
    read_landed,
    read_staged,
)
from starhouse.queries.landing import INGEST_EDUCATION_SQL
from starhouse.queries.staging import STAGE_EDUCATION_SQL
from starhouse.schemas import DIM_SCHOOL, FACT_EDUCATION, RETURN_KEY
from starhouse.sources.extracts import read_extract
from starhouse.sources.warehouse import Warehouse

_KEYS = ("school_key", "lga_key", "date_key")
_MEASURES = tuple(name for name in FACT_EDUCATION.schema.names if name not in _KEYS)
_DIMENSION_COLUMNS = (
    "school_name",
    "school_type",
    "ownership",
    "school_lga",
    "lga_name",
    "year",
)

# CTEs that build the 2024 star schema from a relation named `staged`.
STAR_TABLES = f"""
dim_lga AS (
    SELECT row_number() OVER (ORDER BY lga NULLS LAST) AS lga_key, lga AS lga_name
    FROM (SELECT DISTINCT lga FROM staged)),
dim_school AS (
    SELECT row_number() OVER (ORDER BY school_name NULLS LAST, school_type NULLS LAST,
                                       ownership NULLS LAST, lga_name NULLS LAST) AS school_key, *
    FROM (SELECT DISTINCT school_name, school_type, ownership, lga AS lga_name FROM staged)),
star AS (
    SELECT school_key, lga_key, 1::BIGINT AS date_key, s.school_name, s.school_type, s.ownership,
        s.lga_name AS school_lga, l.lga_name, year, {", ".join(_MEASURES)}
    FROM staged r
    JOIN dim_school s ON r.school_name IS NOT DISTINCT FROM s.school_name
    JOIN dim_lga l ON r.lga IS NOT DISTINCT FROM l.lga_name
    WHERE year = {YEAR}),
school_view AS (
    SELECT lga_name, school_name, school_type, ownership, enrollment_total, enrollment_male,
        enrollment_female, female_enrollment_pct, teachers_total, student_teacher_ratio, classrooms
    FROM star)"""
WITH_STAR = f"WITH staged AS ({STAGE_EDUCATION_SQL}), {STAR_TABLES}"
WITH_STAR_AFTER_DELIVERY = f"""
WITH delivered AS ({INGEST_EDUCATION_SQL}),
raw AS (FROM education_raw UNION ALL FROM delivered),
staged AS ({sql.with_indicators(sql.cleaned_returns("SELECT DISTINCT * FROM raw"))}),
{STAR_TABLES}"""


def build_education_warehouse(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Run the education pipeline from CSV files to the star schema and return its analytical view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(education.LANDING).replace(read_landed(spark, data_dir))
    education.build_warehouse(
        warehouse, restore_delivered_files(spark, data_dir), [year]
    )
    return read_school_view(warehouse)


BUILD_EDUCATION_WAREHOUSE_SQL = f"{WITH_STAR_AFTER_DELIVERY} FROM school_view"


def build_education_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema for all years from only the delivered files and return its analytical view.

    Schools are joined on all attributes, so the view has one row per staged return with a non-null year.
    """
    warehouse = Warehouse.scratch(spark)
    education.build_warehouse(
        warehouse, restore_delivered_files(spark, data_dir), match="full"
    )
    return read_school_view(warehouse)


BUILD_EDUCATION_STAR_SQL = f"""
WITH delivered AS ({INGEST_EDUCATION_SQL})
SELECT lga AS lga_name, school_name, school_type, ownership, enrollment_total, enrollment_male,
    enrollment_female, female_enrollment_pct, teachers_total, student_teacher_ratio, classrooms
FROM ({sql.with_indicators(sql.cleaned_returns("SELECT DISTINCT * FROM delivered"))})
WHERE year IS NOT NULL"""


def load_audit(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count the rows at each stage of the education pipeline without writing any tables."""
    records_df = csv_records.parse_records(
        read_extract(spark, data_dir, "education_csv")
    )
    return count_education_build_rows(
        read_landed(spark, data_dir), csv_records.accepted(records_df), year
    )


LOAD_AUDIT_SQL = f"""
{WITH_STAR_AFTER_DELIVERY}
SELECT 'landed' AS stage, count(*) AS row_count FROM delivered
UNION ALL SELECT 'raw', count(*) FROM raw
UNION ALL SELECT 'clean', count(*) FROM staged
UNION ALL SELECT 'dim_lga', count(*) FROM dim_lga
UNION ALL SELECT 'dim_school', count(*) FROM dim_school
UNION ALL SELECT 'dim_date', 1
UNION ALL SELECT 'fact', count(*) FROM star"""


def load_education_star(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Reload the star schema for the reporting year and return the fact joined to its dimensions.

    Schools are joined on name only, so schools that share a name cause join fan-out.
    """
    warehouse = education_warehouse(spark, data_dir)
    education.load_star(warehouse, [year])
    return layers.read_star(warehouse, FACT_EDUCATION).select(
        *_KEYS, *_DIMENSION_COLUMNS, *_MEASURES
    )


LOAD_EDUCATION_STAR_SQL = f"{WITH_STAR} FROM star"


def load_star_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all years with one fact row per school return. Returns the fact joined to its dimensions."""
    warehouse = education_warehouse(spark, data_dir)
    education.load_star(warehouse, match="full")
    star_df = layers.read_star(warehouse, FACT_EDUCATION)
    return star_df.select(*_KEYS, *_DIMENSION_COLUMNS, *_MEASURES).drop("school_lga")


LOAD_STAR_ALL_YEARS_SQL = f"""
SELECT school_key, lga_key, dense_rank() OVER (ORDER BY year) AS date_key,
    school_name, school_type, ownership, lga AS lga_name, year, {", ".join(_MEASURES)}
FROM (
    SELECT *, dense_rank() OVER (ORDER BY lga NULLS LAST) AS lga_key,
        dense_rank() OVER (ORDER BY school_name NULLS LAST, school_type NULLS LAST,
                                    ownership NULLS LAST, lga NULLS LAST) AS school_key
    FROM ({STAGE_EDUCATION_SQL}))
WHERE year IS NOT NULL"""


def append_reporting_year(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Load earlier years into a star schema, then append the reporting year twice to simulate a retry.

    Returns the school dimension with the load that first added each school and its fact row count.
    """
    warehouse = Warehouse.scratch(spark)
    returns_df = read_landed(spark, data_dir)
    layers.rebuild_staging(
        warehouse, "education", returns_df.filter(col("year") < year)
    )
    education.load_star(warehouse, match="full")
    initial_schools_df = warehouse.read(DIM_SCHOOL.name).select(
        "school_key", lit(1).alias("load")
    )

    layers.rebuild_staging(
        warehouse, "education", returns_df.filter(col("year") == year)
    )
    for _ in range(2):
        education.append_year(warehouse, year)

    fact_counts_df = warehouse.read(FACT_EDUCATION.name).groupBy("school_key").count()
    return (
        warehouse.read(DIM_SCHOOL.name)
        .join(initial_schools_df, "school_key", "left")
        .join(fact_counts_df, "school_key", "left")
        .select(
            *DIM_SCHOOL.schema.names,
            coalesce("load", lit(2)).cast("long").alias("first_load"),
            zero_if_null("count").alias("fact_rows"),
        )
    )


APPEND_REPORTING_YEAR_SQL = f"""
SELECT row_number() OVER (ORDER BY first_load, school_name NULLS LAST, school_type NULLS LAST,
                                   ownership NULLS LAST, lga_name NULLS LAST) AS school_key, *
FROM (
    SELECT school_name, school_type, ownership, lga AS lga_name,
        if(min(year) < {YEAR}, 1, 2)::BIGINT AS first_load, count(*) AS fact_rows
    FROM ({STAGE_EDUCATION_SQL})
    WHERE year <= {YEAR}
    GROUP BY ALL)"""


def dim_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the school dimension with deterministic, consecutive surrogate keys."""
    return dimensions.with_surrogate_keys(
        dimensions.school_members(read_cleaned(spark, data_dir)), "school_key"
    )


DIM_SCHOOL_SQL = f"{WITH_STAR} FROM dim_school"


def dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the education star schema's LGA dimension from cleaned LGA names."""
    return dimensions.with_surrogate_keys(
        dimensions.lga_members([read_cleaned(spark, data_dir)]), "lga_key"
    )


DIM_LGA_SQL = f"{WITH_STAR} FROM dim_lga"


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension from the distinct years in the school returns."""
    return dimensions.with_surrogate_keys(
        dimensions.year_members(read_landed(spark, data_dir)), "date_key"
    )


DIM_YEAR_SQL = """
SELECT row_number() OVER (ORDER BY year) AS date_key, year
FROM (SELECT DISTINCT year FROM education_raw WHERE year IS NOT NULL)"""


def lookup_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``school_key`` for each staged return by joining on all four school attributes."""
    schools_df = dim_school(spark, data_dir)
    keyed_df = facts.lookup_school(
        read_staged(spark, data_dir), schools_df, facts.SchoolMatch.FULL
    )
    return keyed_df.select("school_key", *RETURN_KEY)


LOOKUP_SCHOOL_SQL = f"""
{WITH_STAR}
SELECT school_key, r.lga, r.school_name, year
FROM staged r JOIN dim_school s
  ON r.school_name IS NOT DISTINCT FROM s.school_name AND r.lga IS NOT DISTINCT FROM s.lga_name
 AND r.school_type IS NOT DISTINCT FROM s.school_type
 AND r.ownership IS NOT DISTINCT FROM s.ownership"""


def lookup_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``lga_key`` in the LGA register for each staged return, dropping unmatched rows."""
    register_df = read_extract(spark, data_dir, "lga_register")
    return facts.lookup_lga(read_staged(spark, data_dir), register_df).select(
        "lga_key", *RETURN_KEY
    )


LOOKUP_LGA_SQL = f"""
SELECT lga_key, lga, school_name, year
FROM ({STAGE_EDUCATION_SQL}) JOIN lga_register ON lga = lga_name"""


def lookup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``date_key`` for each staged return, dropping rows with a null year."""
    years_df = broadcast_if_small(dim_year(spark, data_dir))
    return facts.lookup_year(read_staged(spark, data_dir), years_df).select(
        "date_key", *RETURN_KEY
    )


LOOKUP_YEAR_SQL = f"""
SELECT date_key, lga, school_name, year
FROM ({STAGE_EDUCATION_SQL}) JOIN ({DIM_YEAR_SQL}) USING (year)"""


def fact_education(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Load and return the reporting year's education fact table: three keys and ten measures."""
    warehouse = education_warehouse(spark, data_dir)
    education.load_star(warehouse, [year])
    return warehouse.read(FACT_EDUCATION.name)


FACT_EDUCATION_SQL = (
    f"{WITH_STAR} SELECT {', '.join(FACT_EDUCATION.schema.names)} FROM star"
)
