"""Load one fact table per domain at its own grain, with the LGA register as a conformed dimension.

Rows are neither duplicated nor dropped: each staged row goes to its fact table or to quarantine.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starhouse.operators import dimensions
from starhouse.operators.checks import ConstraintViolation
from starhouse.operators.facts import Domains, has_storable_lga, lookup_keys, star_join
from starhouse.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from starhouse.operators.staging import sort_for_storage
from starhouse.plans.layers import (
    extend_dimension,
    extend_dimensions,
    make_fact_audit,
    quarantine_table,
    read_dimensions,
    check_star_conflict,
)
from starhouse.schemas import (
    CONFORMED_DIM_LGA,
    DIM_FACILITY,
    DIM_MONTH,
    DIM_SCHOOL,
    DIM_YEAR,
    DOMAIN_FACTS,
    DOMAIN_ITEM_COLUMNS,
)
from starhouse.session import materialize_to_parquet, run_concurrently
from starhouse.sources.warehouse import Warehouse

# Each domain's required column besides LGA and year, and the measure used to reconcile its load.
ITEM_COLUMNS = {**DOMAIN_ITEM_COLUMNS, "revenue": "year_month"}
CONTROL_MEASURES = {
    "education": "enrollment_total",
    "health": "bed_capacity",
    "revenue": "total_revenue",
}

log = logging.getLogger(__name__)


def load_domain_facts(
    warehouse: Warehouse, staged: Domains, register: DataFrame
) -> dict[str, int]:
    """Overwrite the three fact tables and their quarantine tables, and return fact row counts.

    A rejected row's ``outcome`` is the first rule it violates: ``not_null``, ``length`` or
    ``reference``. The register's keys are preserved, and a conflicting key fails the load.
    """
    spark = warehouse.spark
    check_star_conflict(warehouse, DOMAIN_FACTS["education"])
    extend_dimension(warehouse, CONFORMED_DIM_LGA, register)
    register = broadcast_if_small(register)
    # Materialize the staged rows so that reconciliation can reread them without recomputation.
    staged = run_concurrently(
        spark,
        {name: partial(_sort_and_materialize, df, name) for name, df in staged.items()},
    )
    validated = run_concurrently(
        spark,
        {
            name: partial(_with_validation_outcome, df, ITEM_COLUMNS[name], register)
            for name, df in staged.items()
        },
    )

    schools, facilities, revenue = (
        validated[name].filter("outcome IS NULL") for name in DOMAIN_FACTS
    )
    members = {
        DIM_SCHOOL: dimensions.school_members(schools),
        DIM_FACILITY: dimensions.facility_members(facilities),
        DIM_YEAR: dimensions.year_members(union_by_name([schools, facilities])),
        DIM_MONTH: dimensions.month_members(revenue),
    }
    extend_dimensions(warehouse, members)

    load_jobs = {
        fact.name: partial(
            _load_domain_fact, warehouse, domain, staged[domain], validated[domain]
        )
        for domain, fact in DOMAIN_FACTS.items()
    }
    counts = run_concurrently(spark, load_jobs)
    log.info("Loaded the domain facts: %s", counts)
    return counts


def read_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored ``row_count`` and ``control_total`` by domain, LGA, year and outcome."""
    domain_totals = []
    for domain, fact in DOMAIN_FACTS.items():
        control_total = F.sum(CONTROL_MEASURES[domain]).alias("control_total")
        aggregates = count("*").alias("row_count"), control_total
        by_key = (
            warehouse.read(fact.name).groupBy("lga_key", "date_key").agg(*aggregates)
        )
        dimension_dfs = {
            k: df
            for k, df in read_dimensions(warehouse, fact).items()
            if k in by_key.columns
        }
        loaded_columns = {"lga": col("lga_name"), "outcome": lit("loaded")}
        loaded = star_join(by_key, dimension_dfs).withColumns(loaded_columns)
        rejected = warehouse.read(quarantine_table(domain)).groupBy(
            "lga", "year", "outcome"
        )
        domain_totals.append(
            union_by_name([loaded, rejected.agg(*aggregates)]).withColumn(
                "domain", lit(domain)
            )
        )
    yearly = union_by_name(domain_totals).groupBy(
        "domain", "lga", "year", "outcome", "lga_key"
    )
    return yearly.agg(
        *(F.sum(name).alias(name) for name in ("row_count", "control_total"))
    )


def _sort_and_materialize(staged: DataFrame, domain: str) -> DataFrame:
    return materialize_to_parquet(sort_for_storage(staged, domain))


def _with_validation_outcome(
    rows: DataFrame, item: str, register: DataFrame
) -> DataFrame:
    """Add ``outcome``: the first validation rule that a row violates, or null if it is valid."""
    outcome = (
        when(
            col("lga").isNull() | col("year").isNull() | col(item).isNull(), "not_null"
        )
        .when(~has_storable_lga(), "length")
        .when(col("lga_key").isNull(), "reference")
    )
    with_lga_key = null_safe_join(
        rows, register.withColumnRenamed("lga_name", "lga"), ["lga"], "left"
    )
    return materialize_to_parquet(
        with_lga_key.select(*rows.columns, outcome.alias("outcome"))
    )


def _load_domain_fact(
    warehouse: Warehouse, domain: str, staged: DataFrame, judged: DataFrame
) -> int:
    fact = DOMAIN_FACTS[domain]
    rejected_count = warehouse.table(quarantine_table(domain)).replace(
        judged.dropna(subset="outcome")
    )

    def audit(written: DataFrame) -> None:
        make_fact_audit(warehouse, fact)(written)
        if row_count_diff := staged.count() - rejected_count - written.count():
            raise ConstraintViolation(
                {f"{fact.name} reconciles with staging": abs(row_count_diff)}
            )

    rows = lookup_keys(
        judged.filter("outcome IS NULL"), read_dimensions(warehouse, fact)
    )
    rows = rows.to(fact.schema)
    # Rebalance to avoid a small file per task and month. Years are too few to justify a shuffle.
    if DIM_MONTH in fact.dimensions:
        rows = rows.hint("rebalance", fact.partition_by)
    return warehouse.declare(fact).replace(rows, fact.partition_by, audit)
