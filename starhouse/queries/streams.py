"""Queries that replay stored records through the streaming jobs in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from starhouse.plans.education import LANDING, STAGING
from starhouse.plans.returns import CURRENT_RETURNS
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import YEAR
from starhouse.queries.landing import INGEST_EDUCATION_SQL
from starhouse.queries.quality import STAGED_KEYS_SQL
from starhouse.queries.returns import CLEAN_CORRECTIONS_SQL, LATEST_CORRECTIONS_SQL
from starhouse.queries.staging import STAGE_EDUCATION_SQL
from starhouse.schemas import DIM_SCHOOL
from starhouse.session import new_scratch_path
from starhouse.sources.csv_files import write_deliveries
from starhouse.sources.extracts import read_domains, read_extract
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import corrections, education, ingest, readiness
from starhouse.streaming.batches import replay_as_stream

NUM_MICRO_BATCHES = 3


def stream_ingest_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file in a watched directory exactly once and return the landing table."""
    warehouse = Warehouse.scratch(spark)
    input_dir = new_scratch_path(spark, "deliveries")
    lines_df = read_extract(spark, data_dir, "education_csv")
    for batch_id in range(NUM_MICRO_BATCHES):
        batch_df = lines_df.filter(
            pmod(xxhash64("source_file"), NUM_MICRO_BATCHES) == batch_id
        )
        write_deliveries(batch_df, f"{input_dir}/{batch_id}")
        ingest.ingest_csv_stream(warehouse, input_dir).awaitTermination()
    return warehouse.read(LANDING)


STREAM_INGEST_EDUCATION_SQL = INGEST_EDUCATION_SQL


def stream_stage_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stage a stream of landing rows and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    education.stage_returns(
        warehouse, _replay_extract(spark, data_dir, "education_raw")
    ).awaitTermination()
    return warehouse.read(STAGING)


STREAM_STAGE_EDUCATION_SQL = STAGE_EDUCATION_SQL


def stream_lga_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate dashboard metrics per LGA and year and return the final values."""
    warehouse = Warehouse.scratch(spark)
    returns_stream = _replay_extract(spark, data_dir, "education_raw")
    education.track_lga_metrics(warehouse, returns_stream).awaitTermination()
    return education.read_lga_metrics(warehouse)


STREAM_LGA_METRICS_SQL = f"""
SELECT lga, year, count(*) AS schools, coalesce(sum(enrollment_total), 0)::BIGINT AS students,
    {sql.mean("student_teacher_ratio")} AS avg_ratio,
    {sql.mean("female_enrollment_pct")} AS avg_female_pct
FROM ({STAGE_EDUCATION_SQL})
GROUP BY lga, year"""


def stream_extend_dim_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to new schools as they arrive and return the dimension."""
    warehouse = Warehouse.scratch(spark)
    returns_stream = _replay_extract(spark, data_dir, "education_raw")
    education.extend_dim_school(warehouse, returns_stream).awaitTermination()
    return warehouse.read(DIM_SCHOOL.name)


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed corrections into an empty table and return the latest per school and year."""
    warehouse = Warehouse.scratch(spark)
    corrections_stream = _replay_extract(spark, data_dir, "education_corrections")
    corrections.apply_corrections(warehouse, corrections_stream).awaitTermination()
    return warehouse.read(CURRENT_RETURNS).drop("source_file", "outcome")


STREAM_APPLY_CORRECTIONS_SQL = LATEST_CORRECTIONS_SQL


def stream_daily_corrections(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count streamed corrections per LGA and submission date and return the final counts."""
    warehouse = Warehouse.scratch(spark)
    corrections_stream = _replay_extract(spark, data_dir, "education_corrections")
    corrections.count_daily_corrections(
        warehouse, corrections_stream, year
    ).awaitTermination()
    return corrections.read_daily_corrections(warehouse)


STREAM_DAILY_CORRECTIONS_SQL = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, lga,
    count(DISTINCT submission_id) AS submissions, count(DISTINCT school_name) AS schools,
    count(DISTINCT submission_id) FILTER (year < {YEAR}) AS past_year_submissions
FROM ({CLEAN_CORRECTIONS_SQL})
GROUP BY ALL"""


def stream_domain_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three domains and return whether each LGA and year has enough data to load."""
    warehouse = Warehouse.scratch(spark)
    streams = {
        domain: replay_as_stream(df, NUM_MICRO_BATCHES)
        for domain, df in read_domains(spark, data_dir).items()
    }
    readiness.track_readiness(warehouse, streams).awaitTermination()
    return readiness.read_readiness(warehouse)


STREAM_DOMAIN_READINESS_SQL = f"""
SELECT *, has_education AND has_health AND revenue_months = 12 AS is_ready
FROM (
    SELECT lga, year, bool_or(domain = 'education') AS has_education,
        bool_or(domain = 'health') AS has_health,
        count(DISTINCT item) FILTER (domain = 'revenue' AND list_contains({sql.MONTHS}, item))
            AS revenue_months
    FROM ({STAGED_KEYS_SQL})
    WHERE lga IS NOT NULL AND year IS NOT NULL
    GROUP BY lga, year)"""


def _replay_extract(spark: SparkSession, data_dir: str, extract_name: str) -> DataFrame:
    return replay_as_stream(
        read_extract(spark, data_dir, extract_name), NUM_MICRO_BATCHES
    )
