"""The education pipeline: load CSV files into landing, staging and the education star schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.functions.numbers import zero_if_null
from starhouse.operators.audits import validate_source_files
from starhouse.operators.dimensions import lga_members, school_members, year_members
from starhouse.operators.facts import SchoolMatch, build_fact_education
from starhouse.operators.joins import broadcast_if_small, null_safe_join
from starhouse.plans.ingest import ingest_files
from starhouse.plans.layers import (
    extend_dimensions,
    make_fact_audit,
    landing_table,
    read_dimensions,
    check_star_conflict,
    replace_tables,
    rebuild_staging,
    staging_table,
)
from starhouse.schemas import DIM_LGA, DIM_SCHOOL, DIM_YEAR, FACT_EDUCATION
from starhouse.session import materialize
from starhouse.sources.csv_files import Paths
from starhouse.sources.warehouse import Warehouse

LANDING = landing_table("education")
STAGING = staging_table("education")
REJECTED_FILES = "quarantine.refused_files"

log = logging.getLogger(__name__)


def build_warehouse(
    warehouse: Warehouse,
    csv_paths: Paths,
    years: Sequence[int] | None = None,
    match: SchoolMatch | str = "name",
    multi_line: bool = False,
) -> dict[str, int]:
    """Run the full pipeline and return the row count of every stage.

    Each stage reads the previous stage's stored output. It is safe to rerun after a failure:
    rows from re-ingested files are deduplicated in staging.
    """
    check_star_conflict(warehouse, FACT_EDUCATION)
    return {
        **ingest_files(warehouse, csv_paths, multi_line=multi_line),
        **rebuild_staging(warehouse, "education"),
        **load_star(warehouse, years, match),
    }


def load_star(
    warehouse: Warehouse,
    years: Sequence[int] | None = None,
    match: SchoolMatch | str = "name",
) -> dict[str, int]:
    """Truncate and reload the star schema from staging, and return its row counts.

    Surrogate keys are reset. The fact table is limited to ``years`` if given, while the LGA and
    school dimensions are built from all staged rows.
    """
    match = SchoolMatch(match)
    check_star_conflict(warehouse, FACT_EDUCATION)
    staged = warehouse.read(STAGING)
    # Truncate the fact table first and load it last to preserve referential integrity.
    for table in (FACT_EDUCATION, *FACT_EDUCATION.dimensions):
        warehouse.declare(table).truncate()
    warehouse.declare(FACT_EDUCATION).annotate(match=match.value)
    counts = _extend_dimensions(warehouse, staged, years)
    if years is not None:
        staged = staged.filter(col("year").isin(list(years)))
    counts["fact"] = _replace_fact_years(warehouse, staged, match)
    log.info("Loaded the education star: %s", counts)
    return counts


def append_year(warehouse: Warehouse, year: int) -> dict[str, int]:
    """Add or reload one staged year, and return the number of rows written to each table.

    Existing keys and other years' files are unchanged. Schools are matched using the strategy the
    star schema was loaded with, or ``full`` if it has not been loaded yet.
    """
    check_star_conflict(warehouse, FACT_EDUCATION)
    match = SchoolMatch(
        warehouse.table(FACT_EDUCATION.name).listing().notes.get("match", "full")
    )
    staged = warehouse.read(STAGING).filter(col("year") == year)
    counts = _extend_dimensions(warehouse, staged, [year])
    date_key = (
        warehouse.read(DIM_YEAR.name).filter(col("year") == year).first().date_key
    )
    counts["fact"] = _replace_fact_years(warehouse, staged, match, [date_key])
    log.info("Added %d to the education star: %s", year, counts)
    return counts


def stage_or_quarantine_files(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Stage or quarantine each file in full, and return validation results with ``loaded_rows``."""
    staged = materialize(staged)
    validation_results = materialize(validate_source_files(staged))
    rejected_files = broadcast_if_small(
        validation_results.filter(~col("accepted")).select("source_file")
    )
    replace_tables(
        warehouse,
        {
            STAGING: null_safe_join(
                staged, rejected_files, ["source_file"], "left_anti"
            ),
            REJECTED_FILES: null_safe_join(
                staged, rejected_files, ["source_file"], "left_semi"
            ),
        },
    )
    loaded_counts = warehouse.read(STAGING).groupBy("source_file").count()
    return null_safe_join(
        validation_results, loaded_counts, ["source_file"], "left"
    ).select(*validation_results.columns, zero_if_null("count").alias("loaded_rows"))


def _extend_dimensions(
    warehouse: Warehouse, staged: DataFrame, years: Sequence[int] | None
) -> dict[str, int]:
    members = {
        DIM_LGA: lga_members([staged]),
        DIM_SCHOOL: school_members(staged),
        DIM_YEAR: year_members(staged, years),
    }
    added = extend_dimensions(warehouse, members)
    return {
        "dim_lga": added[DIM_LGA],
        "dim_school": added[DIM_SCHOOL],
        "dim_date": added[DIM_YEAR],
    }


def _replace_fact_years(
    warehouse: Warehouse,
    staged: DataFrame,
    match: SchoolMatch,
    partitions_to_clear: Sequence[int] = (),
) -> int:
    fact = build_fact_education(
        staged, read_dimensions(warehouse, FACT_EDUCATION), match
    )
    audit = make_fact_audit(warehouse, FACT_EDUCATION)
    return warehouse.declare(FACT_EDUCATION).replace_partitions(
        fact, partitions_to_clear, audit=audit
    )
