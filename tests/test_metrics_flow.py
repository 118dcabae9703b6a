"""Tests for the three-domain star schemas, their constraints and their reports."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from starhouse.analytics import reports
from starhouse.functions.periods import Period
from starhouse.operators.checks import ConstraintViolation, find_constraint_violations
from starhouse.operators.dimensions import month_member_for_period
from starhouse.plans import education, layers
from starhouse.schemas import (
    CONFORMED_DIM_LGA,
    DIM_MONTH,
    FACT_LGA_MONTH,
    FACT_METRICS,
    StarTable,
)
from starhouse.sources.table import Table
from tests.helpers import (
    make_domain_dfs,
    make_facility_return,
    make_df,
    make_revenue_row,
    make_school_return,
    collect_tuples,
)

JANUARY = Period(2024, 1)
FEBRUARY = Period(2024, 2)


@pytest.fixture
def records(spark):
    school_returns = [
        make_school_return(pupils=100, teachers=4),
        make_school_return(pupils=300, teachers=0),
        make_school_return("Vale", pupils=81, teachers=4),
        make_school_return("Cove", pupils=None),
        make_school_return("Moor"),
        make_school_return(year=2023),
        make_school_return(None),
    ]
    facility_returns = [
        make_facility_return(),
        make_facility_return(doctors=None, nurses=3),
        make_facility_return("Vale", 1, 4),
        make_facility_return("Cove", 0, 3),
        make_facility_return("Moor"),
        make_facility_return("x" * 51),
    ]
    revenue_rows = [
        make_revenue_row(total=2_500_000_000),
        make_revenue_row("Vale", None),
        make_revenue_row("Cove", 10**9),
        make_revenue_row("moor ", 7),
        make_revenue_row(total=5, month="February"),
        make_revenue_row("Bay", month="February"),
        make_revenue_row(month="Jan"),
    ]
    return make_domain_dfs(spark, school_returns, facility_returns, revenue_rows)


def test_star_tables_reject_rows_that_violate_constraints(spark, warehouse):
    members = {
        CONFORMED_DIM_LGA: make_df(spark, [("Harbour",)], "lga_name string"),
        DIM_MONTH: month_member_for_period(spark, JANUARY),
    }
    layers.extend_dimensions(warehouse, members)

    def insert_fact(*keys):
        fact_df = make_df(spark, [keys], FACT_LGA_MONTH.schema)
        return layers.append_fact(warehouse, FACT_LGA_MONTH, fact_df)

    assert insert_fact(1, JANUARY.key) == 1
    for keys, constraint in [
        ((1, JANUARY.key), "unique"),
        ((2, JANUARY.key), "foreign key"),
    ]:
        with pytest.raises(ConstraintViolation, match=constraint):
            insert_fact(*keys)
    long_name_df = make_df(spark, [("x" * 51,)], "lga_name string")
    with pytest.raises(ConstraintViolation, match="length"):
        layers.extend_dimension(warehouse, CONFORMED_DIM_LGA, long_name_df)
    assert layers.read_star(warehouse, FACT_LGA_MONTH).count() == 1


@pytest.mark.parametrize(
    "load",
    [
        lambda warehouse: education.build_warehouse(warehouse, "returns.csv"),
        lambda warehouse: education.load_star(warehouse),
        lambda warehouse: education.append_year(warehouse, 2024),
    ],
)
def test_load_raises_when_dimensions_belong_to_another_star(warehouse, load):
    warehouse.declare(FACT_LGA_MONTH)
    with pytest.raises(layers.StarConflict, match=FACT_LGA_MONTH.name):
        load(warehouse)
    assert warehouse.table_names() == [FACT_LGA_MONTH.name]


def test_all_declared_constraints_are_checked(spark):
    lga_rows = [
        (1, "A"),
        (2, "A"),
        (3, None),
        (4, None),
        (5, "x" * 50),
        (6, "x" * 51),
        (None, "B"),
    ]
    fact_keys = [
        (1, 1, 202401),
        (1, 1, 202401),
        (2, 99, 202401),
        (3, None, 202402),
        (None, 1, None),
    ]
    tables = {
        CONFORMED_DIM_LGA: make_df(spark, lga_rows, CONFORMED_DIM_LGA.schema),
        DIM_MONTH: month_member_for_period(spark, JANUARY),
        FACT_METRICS: make_df(spark, fact_keys, FACT_METRICS.schema),
    }
    assert dict(collect_tuples(find_constraint_violations(tables))) == {
        "dwh.dim_lga unique (lga_name)": 1,
        "dwh.dim_lga not null (lga_key, lga_name)": 3,
        "dwh.dim_lga length (lga_name)": 1,
        "dwh.fact_metrics unique (fact_id)": 1,
        "dwh.fact_metrics not null (fact_id)": 1,
        "dwh.fact_metrics foreign key (lga_key)": 1,
        "dwh.fact_metrics foreign key (date_key)": 1,
    }


def test_duplicate_ids_are_detected_across_int64_range(spark):
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40]
    duplicate_ids = [-65, -1, 0, 63, 63, 64, 2**63 - 1]
    table = StarTable("dwh.ids", StructType.fromDDL("id long"), primary_key=("id",))

    def collect_violations(values):
        df = make_df(spark, [(value,) for value in values], table.schema)
        return collect_tuples(find_constraint_violations({table: df}))

    assert collect_violations(ids) == []
    assert collect_violations(ids + duplicate_ids) == [
        ("dwh.ids unique (id)", len(duplicate_ids))
    ]
