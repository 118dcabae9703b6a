"""Load and read the landing, staging and star schema tables of any domain."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starhouse.operators.checks import StarRows, enforce_constraints
from starhouse.operators.dimensions import new_members, with_surrogate_keys
from starhouse.operators.facts import star_join
from starhouse.operators.joins import broadcast_if_small
from starhouse.operators.staging import STAGING_STEPS, range_partition, sort_for_storage
from starhouse.schemas import (
    DIM_FACILITY,
    DIM_LGA,
    DIM_SCHOOL,
    LANDING_SCHEMAS,
    STAR_SCHEMAS,
    StarTable,
)
from starhouse.session import run_concurrently
from starhouse.sources.table import Audit
from starhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StarConflict(ValueError):
    """Raised when the warehouse already contains a different star schema."""


def landing_table(domain: str) -> str:
    """Return the table name for a domain's raw rows."""
    return f"landing.{domain}_raw"


def filings_table(domain: str) -> str:
    """Return the table name for rows ingested by refreshes, which take precedence over other rows."""
    return f"landing.{domain}_filings"


def staging_table(domain: str) -> str:
    """Return the table name for a domain's cleaned rows."""
    return f"staging.{domain}_clean"


def quarantine_table(domain: str) -> str:
    """Return the table name for a domain's rows that cannot be loaded into any star schema."""
    return f"quarantine.{domain}"


def replace_tables(warehouse: Warehouse, dfs_by_table: Mapping[str, DataFrame]) -> None:
    """Overwrite the named tables concurrently."""
    writes = {
        name: partial(warehouse.table(name).replace, df)
        for name, df in dfs_by_table.items()
    }
    run_concurrently(warehouse.spark, writes)


def land_domains(
    warehouse: Warehouse, domains: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each domain's landing table and return the stored rows."""
    landing_dfs = {
        landing_table(name): df.to(LANDING_SCHEMAS[name])
        for name, df in domains.items()
    }
    replace_tables(warehouse, landing_dfs)
    return {domain: warehouse.read(landing_table(domain)) for domain in domains}


def rebuild_staging(
    warehouse: Warehouse, domain: str, landing_df: DataFrame | None = None
) -> dict[str, int]:
    """Rebuild a domain's staging table and return its ``raw`` and ``clean`` row counts.

    Reads the warehouse's landing table unless ``landing_df`` is provided.
    """
    if landing_df is None:
        landing_df = warehouse.read(landing_table(domain))
    staged_df = sort_for_storage(
        STAGING_STEPS[domain](range_partition(landing_df)), domain
    )
    rebuild = partial(warehouse.table(staging_table(domain)).replace, staged_df)
    counts = run_concurrently(
        warehouse.spark, {"raw": landing_df.count, "clean": rebuild}
    )
    log.info("Staged %s: %s", domain, counts)
    return counts


def compact_landing(warehouse: Warehouse, domain: str) -> int:
    """Remove exact duplicates from a landing table and return the remaining row count."""
    return warehouse.table(landing_table(domain)).rewrite(lambda df: df.distinct())


def check_star_conflict(warehouse: Warehouse, fact: StarTable) -> None:
    """Raise ``StarConflict`` if loading ``fact`` would change the dimensions of another fact table."""
    for other in (other for star in STAR_SCHEMAS if fact not in star for other in star):
        if warehouse.table(other.name).exists():
            raise StarConflict(
                f"{other.name} is here already. Give {fact.name} its own warehouse."
            )


def find_stored_fact(warehouse: Warehouse, *candidates: StarTable) -> StarTable | None:
    """Return the first candidate fact table that exists in the warehouse, if any."""
    return next(
        (fact for fact in candidates if warehouse.table(fact.name).exists()), None
    )


def find_new_members(
    warehouse: Warehouse, members: StarRows
) -> dict[StarTable, DataFrame]:
    """Return the members missing from each dimension, with the keys they would be assigned."""

    def find_missing(dimension: StarTable, candidates_df: DataFrame) -> DataFrame:
        table = warehouse.declare(dimension)
        key = dimension.key
        if table.listing().folders or key in candidates_df.columns:
            return new_members(table.read(), candidates_df, key, table.highest_key(key))
        return with_surrogate_keys(candidates_df, key)

    lookups = {
        dimension: partial(find_missing, dimension, df)
        for dimension, df in members.items()
    }
    return run_concurrently(warehouse.spark, lookups)


def add_members(
    warehouse: Warehouse, additions: StarRows, facts: StarRows | None = None
) -> dict[StarTable, int]:
    """Append keyed members after enforcing constraints on the dimensions and any given fact rows."""
    tables = {dimension: warehouse.declare(dimension) for dimension in additions}
    extended_dfs = {
        dim: tables[dim].read().unionByName(df) for dim, df in additions.items()
    }
    enforce_constraints({**extended_dfs, **(facts or {})})
    writes = {dim: partial(tables[dim].append, df) for dim, df in additions.items()}
    return run_concurrently(warehouse.spark, writes)


def extend_dimensions(warehouse: Warehouse, members: StarRows) -> dict[StarTable, int]:
    """Validate and append missing members, returning counts per dimension. Existing keys are preserved."""
    return add_members(warehouse, find_new_members(warehouse, members))


def extend_dimension(
    warehouse: Warehouse, dimension: StarTable, members_df: DataFrame
) -> int:
    """Run ``extend_dimensions`` for a single dimension."""
    return extend_dimensions(warehouse, {dimension: members_df})[dimension]


def make_fact_audit(
    warehouse: Warehouse, fact: StarTable, beside: DataFrame | None = None
) -> Audit:
    """Build an audit that validates new fact rows against the constraints and stored dimensions.

    Existing rows passed as ``beside`` are validated together with the new rows. The audit reads keys
    from the new files before they are committed, so the fact is computed only once.
    """

    def audit(new_df: DataFrame) -> None:
        dimensions = {
            dimension: warehouse.read(dimension.name) for dimension in fact.dimensions
        }
        enforce_constraints(
            {fact: new_df if beside is None else beside.union(new_df)}, dimensions
        )

    return audit


def append_fact(warehouse: Warehouse, fact: StarTable, df: DataFrame) -> int:
    """Append rows to a fact table by column name, unless the result would violate a constraint."""
    table = warehouse.declare(fact)
    return table.append(df, audit=make_fact_audit(warehouse, fact, beside=table.read()))


def read_dimensions(warehouse: Warehouse, fact: StarTable) -> dict[str, DataFrame]:
    """Read a fact table's dimensions, indexed by key column name.

    The LGA dimension is broadcast if it fits in memory, to avoid shuffling the fact table.
    """
    dimensions = {
        dimension.key: warehouse.read(dimension.name) for dimension in fact.dimensions
    }
    return {**dimensions, DIM_LGA.key: broadcast_if_small(dimensions[DIM_LGA.key])}


def read_star(warehouse: Warehouse, fact: StarTable) -> DataFrame:
    """Read a fact table joined to all its dimensions. A school's own LGA is renamed ``school_lga``."""
    dimensions = read_dimensions(warehouse, fact)
    fact_df = warehouse.read(fact.name)
    for dimension, lga_alias in (
        (DIM_SCHOOL, "school_lga"),
        (DIM_FACILITY, "facility_lga"),
    ):
        if dimension in fact.dimensions:
            members_df = dimensions[dimension.key].withColumnRenamed(
                "lga_name", lga_alias
            )
            dimensions[dimension.key] = members_df.drop(
                *set(fact_df.columns) - {dimension.key}
            )
    return star_join(fact_df, dimensions)
