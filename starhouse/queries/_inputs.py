"""Default reporting periods and shared inputs for the predefined jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.periods import Period
from starhouse.operators.facts import filter_to_period, filter_storable_lgas
from starhouse.operators.returns import current_returns
from starhouse.operators.staging import STAGING_STEPS, clean_text
from starhouse.plans.layers import rebuild_staging
from starhouse.plans.returns import CURRENT_RETURNS, read_current_returns
from starhouse.schemas import DOMAIN_MEASURES
from starhouse.session import Result, new_scratch_path, run_concurrently
from starhouse.sources.csv_files import write_deliveries
from starhouse.sources.extracts import read_domains, read_extract
from starhouse.sources.warehouse import Warehouse

FIRST_YEAR = 2019
YEAR = 2024
PERIOD = Period(YEAR, 1)


def read_landed(
    spark: SparkSession, data_dir: str, domain: str = "education"
) -> DataFrame:
    """Read a domain's raw rows."""
    return read_extract(spark, data_dir, f"{domain}_raw")


def read_cleaned(
    spark: SparkSession, data_dir: str, domain: str = "education"
) -> DataFrame:
    """Read cleaned rows without deduplicating, avoiding a shuffle for jobs that tolerate duplicates."""
    return clean_text(read_landed(spark, data_dir, domain))


def read_staged(
    spark: SparkSession, data_dir: str, domain: str = "education"
) -> DataFrame:
    """Read a domain's raw rows and apply its staging transformations."""
    return STAGING_STEPS[domain](read_landed(spark, data_dir, domain))


def read_staged_domains(
    spark: SparkSession, data_dir: str, *domains: str
) -> dict[str, DataFrame]:
    """Return the staged rows of the given domains, defaulting to all three."""
    return {
        domain: read_staged(spark, data_dir, domain)
        for domain in domains or DOMAIN_MEASURES
    }


def current(spark: SparkSession, data_dir: str, by_school: bool = False) -> DataFrame:
    """Read one cleaned return per school and year, with any corrections merged into the warehouse."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.table(CURRENT_RETURNS).exists():
        return read_current_returns(warehouse)
    return current_returns(read_landed(spark, data_dir), by_school=by_school)


def read_period_domains(
    spark: SparkSession, data_dir: str, period: Period
) -> dict[str, DataFrame]:
    """Read the raw rows used to build the period's three-domain fact table."""
    return filter_storable_lgas(filter_to_period(read_domains(spark, data_dir), period))


def restore_delivered_files(
    spark: SparkSession, data_dir: str, domain: str = "education"
) -> str:
    """Restore a domain's archived CSV deliveries as files and return their directory."""
    output_dir = new_scratch_path(spark, "deliveries")
    write_deliveries(read_extract(spark, data_dir, f"{domain}_csv"), output_dir)
    return output_dir


def for_each_domain(
    spark: SparkSession, step: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``step`` concurrently for all three domains and return the results by domain."""
    return run_concurrently(
        spark, {domain: partial(step, domain) for domain in DOMAIN_MEASURES}
    )


def education_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the school returns loaded into staging."""
    warehouse = Warehouse.scratch(spark)
    rebuild_staging(warehouse, "education", read_landed(spark, data_dir))
    return warehouse
