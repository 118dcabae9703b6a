"""Refresh and read the dashboard's data mart tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.analytics import dashboard, estimates
from starhouse.plans.layers import replace_tables
from starhouse.schemas import DIM_LGA, DIM_SCHOOL, DIM_YEAR, FACT_EDUCATION
from starhouse.sources.warehouse import Warehouse

HEADLINE = "marts.headline"
LGA_OPTIONS = "marts.lga_options"
RATIO_BY_LGA = "marts.ratio_by_lga"
OWNERSHIP_COUNTS = "marts.ownership_counts"
SCHOOL_DETAIL = "marts.school_detail"
SCHOOL_SKETCHES = "marts.school_sketches"


def read_school_view(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Build the analytical school view from the current education star schema tables.

    The view has no year column. It covers all loaded years unless filtered by ``year``.
    """
    fact = warehouse.read(FACT_EDUCATION.name)
    if year is not None:
        year_rows = warehouse.read(DIM_YEAR.name).filter(col("year") == year).take(1)
        fact = fact.filter(col("date_key").isin([row.date_key for row in year_rows]))
    dimensions = (warehouse.read(table.name) for table in (DIM_SCHOOL, DIM_LGA))
    return dashboard.build_school_view(fact, *dimensions)


def register_school_view(
    warehouse: Warehouse, name: str = "school_view", year: int | None = None
) -> DataFrame:
    """Register the school view as a temporary view called ``name``, and return it."""
    view = read_school_view(warehouse, year)
    view.createOrReplaceTempView(name)
    return view


@contextmanager
def cached_school_view(
    warehouse: Warehouse, year: int | None = None
) -> Iterator[DataFrame]:
    """Eagerly cache the school view for the ``with`` block and unpersist it on exit."""
    view = read_school_view(warehouse, year).persist()
    try:
        view.count()
        yield view
    finally:
        view.unpersist()


def refresh_dashboard(
    warehouse: Warehouse,
    lgas: dashboard.LgaSelection = None,
    ownerships: Iterable[str] = dashboard.DEFAULT_OWNERSHIPS,
    year: int | None = None,
    target_warehouse: Warehouse | None = None,
) -> None:
    """Overwrite all five dashboard tables in ``target_warehouse``, which defaults to ``warehouse``.

    The LGA and ownership filters do not apply to the headline metrics or the LGA options.
    """
    with cached_school_view(warehouse, year) as view:
        filtered = dashboard.filter_schools(view, lgas, ownerships)
        datasets = {
            HEADLINE: dashboard.compute_headline_metrics(view),
            LGA_OPTIONS: dashboard.get_lga_options(view),
            RATIO_BY_LGA: dashboard.ratio_by_lga(filtered),
            OWNERSHIP_COUNTS: dashboard.count_by_ownership(filtered),
            SCHOOL_DETAIL: filtered,
        }
        replace_tables(target_warehouse or warehouse, datasets)


def read_dashboard_metrics(warehouse: Warehouse) -> DataFrame:
    """Read all stored dashboard metrics, keyed by dataset and label."""
    datasets = (
        warehouse.read(name) for name in (HEADLINE, RATIO_BY_LGA, OWNERSHIP_COUNTS)
    )
    return dashboard.union_dashboard_metrics(*datasets)


def refresh_school_counts(warehouse: Warehouse, cleaned: DataFrame) -> DataFrame:
    """Write a distinct-count sketch of schools per LGA and year, and return all estimates."""
    table = warehouse.table(SCHOOL_SKETCHES)
    table.replace(estimates.build_school_sketches(cleaned))
    return estimates.estimate_school_counts(table.read())
