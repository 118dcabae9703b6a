"""Maintain the current returns table, its corrections and the school history dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.operators import returns
from starhouse.operators.joins import broadcast_if_small, null_safe_join
from starhouse.plans.education import LANDING, STAGING
from starhouse.plans.layers import filings_table
from starhouse.plans.merge import append_once, upsert
from starhouse.schemas import (
    CORRECTED_RETURNS,
    CORRECTIONS,
    EDUCATION_LANDING,
    INDICATOR_COLUMNS,
    RETURN_KEY,
)
from starhouse.session import materialize, run_concurrently
from starhouse.sources.amendments import MergeOnReadTable
from starhouse.sources.warehouse import Warehouse

CURRENT_RETURNS = "dwh.current_returns"
SCHOOL_HISTORY = "dwh.dim_school_history"
UNKEYED_CORRECTIONS = "quarantine.corrections"
WITHDRAWN = "quarantine.withdrawn_returns"


def declare_current_returns(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the current returns table, creating an empty one if it does not exist."""
    table = warehouse.table(CURRENT_RETURNS)
    table.declare(CORRECTED_RETURNS, partition_by="year")
    return table


def store_current_returns(
    warehouse: Warehouse, landing_df: DataFrame | None = None
) -> int:
    """Overwrite the current returns table from landing data, discarding any corrections.

    Reads the warehouse's landing table unless ``landing_df`` is provided.
    """
    version = warehouse.table(LANDING).listing().version
    current_df = _uncorrected_returns(
        warehouse.read(LANDING) if landing_df is None else landing_df
    )
    return warehouse.table(CURRENT_RETURNS).replace(
        current_df, "year", landing_version=version
    )


def read_current_returns(warehouse: Warehouse) -> DataFrame:
    """Read one return per school and year, including merged corrections, which have no ``source_file``.

    Uses the stored table as is, unless the landing table has changed since it was built. In that
    case, the stored corrections are applied on top of returns recomputed from the landing table.
    """
    table = warehouse.table(CURRENT_RETURNS)
    current_df = table.read()
    source_version = table.listing().notes.get("landing_version", 0)
    if source_version != warehouse.table(LANDING).listing().version:
        corrected_df = current_df.filter(col("submission_id").isNotNull())
        base_df = _uncorrected_returns(warehouse.read(LANDING))
        current_df = null_safe_join(
            base_df, corrected_df, RETURN_KEY, "left_anti"
        ).unionByName(corrected_df)
    return current_df.select(*EDUCATION_LANDING.names, *INDICATOR_COLUMNS)


def merge_corrections(
    warehouse: Warehouse, corrections_df: DataFrame
) -> dict[str, int]:
    """Upsert resubmitted returns, keeping the latest submission per school and year.

    Idempotent and independent of arrival order. Each correction with an incomplete key is
    quarantined once. Returns the counts of rows ``written`` and newly ``quarantined``.
    """

    def merge() -> int:
        changes_df = returns.as_inserted(returns.valid_corrections(corrections_df))
        table = declare_current_returns(warehouse)
        return upsert(table, changes_df, RETURN_KEY, returns.resolve_latest_versions)

    steps = {
        "written": merge,
        "quarantined": lambda: quarantine_unkeyed(warehouse, corrections_df),
    }
    return run_concurrently(warehouse.spark, steps)


def quarantine_unkeyed(warehouse: Warehouse, corrections_df: DataFrame) -> int:
    """Idempotently quarantine corrections with an incomplete key and return the number added."""
    table = warehouse.table(UNKEYED_CORRECTIONS).declare(CORRECTIONS)
    unkeyed_df = returns.unkeyed_corrections(corrections_df).distinct()
    return table.append(unkeyed_df.join(table.read(), "submission_id", "left_anti"))


def withdraw_files(warehouse: Warehouse, files_df: DataFrame) -> dict[str, int]:
    """Move the rows of each ``source_file`` in ``files_df`` from landing to quarantine.

    The rows are also removed from staging and the current returns, restoring any returns they had
    superseded. Corrections are kept. Every step is idempotent, so an interrupted run can be retried.
    Returns the counts of rows newly ``withdrawn`` and return keys ``resolved`` again.
    """
    file_names_df = broadcast_if_small(files_df.select("source_file").distinct())

    def filter_by_source_file(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return null_safe_join(df, file_names_df, ["source_file"], how)

    withdrawn_count = append_once(
        warehouse.table(WITHDRAWN), filter_by_source_file(warehouse.read(LANDING))
    )
    for table in map(warehouse.table, (LANDING, filings_table("education"), STAGING)):
        if table.exists() and not filter_by_source_file(table.read()).isEmpty():
            table.rewrite(lambda df: filter_by_source_file(df, "left_anti"))

    current_table = declare_current_returns(warehouse)
    orphaned_df = materialize(
        filter_by_source_file(current_table.read()).select(*RETURN_KEY)
    )
    resolved_count = orphaned_df.count()
    if resolved_count:
        current_table.amend(
            _uncorrected_returns(warehouse.read(LANDING), orphaned_df),
            RETURN_KEY,
            removed=orphaned_df,
        )
    return {"withdrawn": withdrawn_count, "resolved": resolved_count}


def store_school_history(warehouse: Warehouse, current_df: DataFrame) -> int:
    """Overwrite the versioned school dimension."""
    return warehouse.table(SCHOOL_HISTORY).replace(returns.school_history(current_df))


def _uncorrected_returns(
    landing_df: DataFrame, keys_df: DataFrame | None = None
) -> DataFrame:
    current_df = returns.current_returns(landing_df, keys_df, by_school=True)
    return returns.as_uncorrected(current_df).select(CORRECTED_RETURNS.names)
