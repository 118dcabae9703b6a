"""Publish management reports from a stored three-domain star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starhouse.analytics import reports
from starhouse.functions.periods import Period
from starhouse.operators.joins import union_by_name
from starhouse.plans.layers import replace_tables, find_stored_fact
from starhouse.schemas import CONFORMED_DIM_LGA, FACT_LGA_MONTH, FACT_METRICS, StarTable
from starhouse.session import materialize
from starhouse.sources.table import TableNotFoundError
from starhouse.sources.warehouse import Warehouse

REPORTS = ("top_lgas", "pupil_teacher_ratio", "health_vs_revenue")


def reportable_fact(warehouse: Warehouse) -> StarTable | None:
    """Return the warehouse's three-domain fact table, if any."""
    return find_stored_fact(warehouse, FACT_LGA_MONTH, FACT_METRICS)


def read_lga_metrics(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Return each LGA's student total and mean ratio for one period, or for all periods."""
    return _with_lga_name(
        warehouse,
        reports.compute_lga_metrics(_read_fact(warehouse, period), area="lga_key"),
    )


def read_counted_services(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Count fact rows (``copies``) by LGA and health and revenue measures, for one period or all."""
    grouped = _read_fact(warehouse, period).groupBy(
        "lga_key", "doctors", "nurses", "total_revenue"
    )
    return _with_lga_name(warehouse, grouped.agg(count("*").alias("copies")))


def publish_reports(
    warehouse: Warehouse, top_n: int = 5, into: Warehouse | None = None
) -> None:
    """Write all three reports to ``marts.<report>``, each covering all periods in its own sort order.

    Writes to the source warehouse unless ``into`` specifies another.
    """
    metrics_df = materialize(read_lga_metrics(warehouse))
    report_dfs = (
        reports.get_top_lgas(metrics_df, top_n),
        reports.pupil_teacher_ratio(metrics_df),
        reports.health_vs_revenue(read_counted_services(warehouse)),
    )
    replace_tables(
        into or warehouse,
        {f"marts.{name}": df for name, df in zip(REPORTS, report_dfs)},
    )


def read_reports(warehouse: Warehouse) -> DataFrame:
    """Union all published reports, adding a ``report`` column with the report name."""
    return union_by_name(
        warehouse.read(f"marts.{name}").select(lit(name).alias("report"), "*")
        for name in REPORTS
    )


def _read_fact(warehouse: Warehouse, period: Period | None) -> DataFrame:
    fact = reportable_fact(warehouse)
    if fact is None:
        raise TableNotFoundError(
            f"There is no three-domain star at {warehouse.location}."
        )
    fact_df = warehouse.read(fact.name)
    return fact_df if period is None else fact_df.filter(col("date_key") == period.key)


def _with_lga_name(warehouse: Warehouse, summary_df: DataFrame) -> DataFrame:
    """Replace ``lga_key`` with the LGA name. The join is deferred until the fact is aggregated."""
    return summary_df.join(warehouse.read(CONFORMED_DIM_LGA.name), "lga_key").drop(
        "lga_key"
    )
