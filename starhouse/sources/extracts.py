"""Readers for source system extracts, each stored as ``<data_dir>/<name>.parquet``.

``data_dir`` may also be a warehouse location, whose extracts are the ``landing.<name>`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas
from starhouse.sources.warehouse import Warehouse

EXTRACT_SCHEMAS = {
    "education_raw": schemas.EDUCATION_LANDING,
    "education_csv": schemas.CSV_LINES,
    "education_corrections": schemas.CORRECTIONS,
    "health_raw": schemas.HEALTH,
    "health_csv": schemas.CSV_LINES,
    "revenue_raw": schemas.REVENUE,
    "revenue_csv": schemas.CSV_LINES,
    "lga_register": schemas.DIM_LGA.schema,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, avoiding a schema inference job."""
    landing_table = Warehouse(spark, data_dir).table(f"landing.{name}")
    if landing_table.exists():
        return landing_table.read().to(EXTRACT_SCHEMAS[name])
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_domains(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw education, health and revenue extracts, keyed by domain."""
    return {
        domain: read_extract(spark, data_dir, f"{domain}_raw")
        for domain in schemas.DOMAIN_MEASURES
    }
