"""Load the star schema of current returns and apply corrections without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.operators.dimensions import lga_members, school_members, year_members
from starhouse.operators.facts import has_storable_lga, lookup_keys
from starhouse.operators.ordering import max_row_per_key
from starhouse.operators.returns import SUBMISSION_ORDER, valid_corrections
from starhouse.plans.layers import (
    extend_dimensions,
    make_fact_audit,
    read_dimensions,
    read_star,
    check_star_conflict,
)
from starhouse.plans.merge import append_once, upsert
from starhouse.plans.returns import quarantine_unkeyed
from starhouse.schemas import (
    CONFORMED_DIM_LGA,
    CORRECTIONS,
    DIM_SCHOOL,
    DIM_YEAR,
    FACT_RETURNS,
    RETURN_KEY,
)
from starhouse.session import materialize_to_parquet, run_concurrently
from starhouse.sources.warehouse import Warehouse

OVERLONG_AREAS = "quarantine.overlong_areas"


def load_returns(warehouse: Warehouse, current_df: DataFrame) -> int:
    """Overwrite the fact table with one uncorrected row per current return. Returns the row count."""
    check_star_conflict(warehouse, FACT_RETURNS)
    fact_df = _prepare_fact_rows(warehouse, current_df)
    audit = make_fact_audit(warehouse, FACT_RETURNS)
    return warehouse.declare(FACT_RETURNS).replace(
        fact_df, FACT_RETURNS.partition_by, audit
    )


def upsert_corrections(
    warehouse: Warehouse, corrections_df: DataFrame
) -> dict[str, int]:
    """Upsert the latest submission per school and year into the fact table, preserving existing keys.

    Idempotent and independent of arrival order. Returns the counts of fact rows ``written``
    and corrections newly ``quarantined`` for an incomplete key.
    """
    check_star_conflict(warehouse, FACT_RETURNS)
    quarantined_count = quarantine_unkeyed(warehouse, corrections_df)
    latest_df = max_row_per_key(
        valid_corrections(corrections_df), RETURN_KEY, SUBMISSION_ORDER
    )
    written_count = upsert(
        warehouse.declare(FACT_RETURNS),
        _prepare_fact_rows(warehouse, latest_df),
        FACT_RETURNS.primary_key,
        lambda versions_df: max_row_per_key(
            versions_df, FACT_RETURNS.primary_key, SUBMISSION_ORDER
        ),
        make_fact_audit(warehouse, FACT_RETURNS),
    )
    return {"written": written_count, "quarantined": quarantined_count}


def read_returns(warehouse: Warehouse) -> DataFrame:
    """Read the star schema as current returns with their dimension keys, for rankings and plans."""
    return read_star(warehouse, FACT_RETURNS).withColumn("lga", col("lga_name"))


def _prepare_fact_rows(warehouse: Warehouse, returns_df: DataFrame) -> DataFrame:
    """Quarantine rows with overlong LGA names; extend the dimensions and look up keys for the rest."""
    returns_df = materialize_to_parquet(returns_df)
    valid_df = returns_df.filter(has_storable_lga())
    overlong_df = returns_df.filter(~has_storable_lga())
    members = {
        CONFORMED_DIM_LGA: lga_members([valid_df]),
        DIM_SCHOOL: school_members(valid_df),
        DIM_YEAR: year_members(valid_df),
    }
    quarantine = warehouse.table(OVERLONG_AREAS)
    steps = {
        "quarantined": lambda: append_once(quarantine, overlong_df.to(CORRECTIONS)),
        "added": lambda: extend_dimensions(warehouse, members),
    }
    run_concurrently(warehouse.spark, steps)
    return lookup_keys(valid_df, read_dimensions(warehouse, FACT_RETURNS)).to(
        FACT_RETURNS.schema
    )
