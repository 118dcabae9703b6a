"""End-to-end tests for the education star schema and dashboard, including reruns and failures."""

from __future__ import annotations

from collections import Counter

import pytest

from starhouse import Warehouse
from starhouse.analytics import dashboard
from starhouse.operators.checks import ConstraintViolation, enforce_constraints
from starhouse.operators.dimensions import school_members
from starhouse.operators.staging import preview, preview_education, stage_education
from starhouse.plans import dashboard as stored
from starhouse.plans import education, layers
from starhouse.queries import dashboard as jobs
from starhouse.schemas import DIM_SCHOOL, FACT_EDUCATION, INDICATOR_COLUMNS
from tests.extracts import HEADER
from tests.helpers import (
    Stop,
    collect_multiset,
    run_and_get_plan,
    make_df,
    make_landing_df,
    make_school_return,
    fail_before_commit,
    collect_tuples,
)

STAR_TABLES = (FACT_EDUCATION, *FACT_EDUCATION.dimensions)

# Synthetic extract: a duplicate, two schools with the same name, a prior year and a malformed row.
SAMPLE_CSV = f"""{HEADER}
harbour,Hill School,Primary,Public,165,65,100,8,2,6,5,2024
harbour,Hill School,Primary,Public,165,65,100,8,2,6,5,2024
Vale,Hill School,Primary,Private,300,300,0,0,0,0,9,2024
Vale,Mill School,Primary,Mission,200,100,100,10,5,5,6,2024
Moor,Old School,Primary,Public,90,45,45,3,1,2,2,2023
Moor,Odd School,Primary,Public,ninety
"""


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "returns.csv"
    path.write_text(SAMPLE_CSV)
    return str(path)


def collect_star_tables(warehouse):
    return [collect_multiset(warehouse.read(table.name)) for table in STAR_TABLES]


def load_returns(warehouse, returns, **options):
    layers.rebuild_staging(
        warehouse, "education", make_landing_df(warehouse.spark, returns)
    )
    return education.load_star(warehouse, **options)


def make_counted_view(spark, returns):
    staged_df = stage_education(make_landing_df(spark, returns))
    return dashboard.build_counted_school_view(staged_df, school_members(staged_df))


def test_staging_removes_only_exact_duplicates(spark, warehouse):
    returns = [
        make_school_return(),
        make_school_return(),
        make_school_return(" harbour\t"),
        make_school_return(source_file="b.csv"),
    ]
    assert layers.rebuild_staging(
        warehouse, "education", make_landing_df(spark, returns)
    ) == {"raw": 4, "clean": 3}
    assert collect_multiset(warehouse.read(education.STAGING).select("lga")) == {
        ("Harbour",): 3
    }


@pytest.mark.parametrize("n", [1, 3, 9])
def test_education_preview_matches_full_staging_preview(spark, n):
    lgas = ["vale", " Vale", "Vale", "Vale", None, "moor", "Zone"]
    landing_df = make_landing_df(spark, [make_school_return(lga) for lga in lgas])
    assert collect_tuples(preview_education(landing_df, n)) == collect_tuples(
        preview(stage_education(landing_df), n=n)
    )


def test_staging_computes_indicators(spark):
    headcounts = [(165, 8), (203, 200), (300, 0), (0, None)]
    returns = [
        make_school_return(pupils=pupils, teachers=teachers)
        for pupils, teachers in headcounts
    ]
    assert collect_multiset(
        stage_education(make_landing_df(spark, returns)).select(*INDICATOR_COLUMNS)
    ) == Counter(
        [
            (20.62, 49.7, 50.0),
            (1.01, 49.75, 50.0),
            (300.0, 50.0, 0.0),
            (None, 0.0, None),
        ]
    )


def test_build_retried_after_failures_matches_uninterrupted_build(
    spark, warehouse, delivery, tmp_path, monkeypatch
):
    education.build_warehouse(warehouse, delivery, [2024])
    location = str(tmp_path / "disturbed")

    for table in (
        education.LANDING,
        education.STAGING,
        DIM_SCHOOL.name,
        FACT_EDUCATION.name,
    ):
        fail_before_commit(monkeypatch, table)
        with pytest.raises(Stop):
            education.build_warehouse(Warehouse(spark, location), delivery, [2024])
    recovered_warehouse = Warehouse(spark.newSession(), location)
    education.build_warehouse(recovered_warehouse, delivery, [2024])

    assert collect_star_tables(recovered_warehouse) == collect_star_tables(warehouse)
    enforce_constraints(
        {table: recovered_warehouse.read(table.name) for table in STAR_TABLES}
    )


@pytest.mark.parametrize(("match", "fact_rows"), [("name", 8), ("full", 4)])
def test_duplicate_school_names_fan_out_only_when_joined_by_name(
    warehouse, match, fact_rows
):
    returns = [
        make_school_return(lga, name)
        for lga in ("Harbour", None)
        for name in ("Hill School", None)
    ]
    assert (
        load_returns(warehouse, [*returns, make_school_return(year=None)], match=match)[
            "fact"
        ]
        == fact_rows
    )


def test_full_reload_resets_surrogate_keys(warehouse):
    load_returns(
        warehouse,
        [make_school_return(name="A"), make_school_return(name="B", year=2023)],
    )
    load_returns(warehouse, [make_school_return(name="B")])
    star_df = layers.read_star(warehouse, FACT_EDUCATION)
    assert collect_tuples(star_df.select("school_key", "date_key", "school_name")) == [
        (1, 1, "B")
    ]
    assert warehouse.read(FACT_EDUCATION.name).count() == 1


def test_invalid_match_option_raises_before_truncating_star(warehouse):
    load_returns(warehouse, [make_school_return()])
    with pytest.raises(ValueError, match="not a valid SchoolMatch"):
        education.load_star(warehouse, match="nearly")
    assert warehouse.read(FACT_EDUCATION.name).count() == 1


def test_append_year_is_idempotent_and_preserves_other_partitions(
    spark, warehouse, monkeypatch
):
    load_returns(warehouse, [make_school_return(name="M", year=2023)], match="full")
    old_files = set(warehouse.read(FACT_EDUCATION.name).inputFiles())
    layers.rebuild_staging(
        warehouse,
        "education",
        make_landing_df(
            spark, [make_school_return(name="M"), make_school_return("Cove", "A")]
        ),
    )

    fail_before_commit(monkeypatch, FACT_EDUCATION.name)
    with pytest.raises(Stop):
        education.append_year(warehouse, 2024)
    education.append_year(warehouse, 2024)
    rerun_counts = education.append_year(warehouse, 2024)

    assert rerun_counts == {"dim_lga": 0, "dim_school": 0, "dim_date": 0, "fact": 2}
    star_df = layers.read_star(warehouse, FACT_EDUCATION).select(
        "year", "school_name", "school_key"
    )
    assert collect_multiset(star_df) == Counter(
        [(2023, "M", 1), (2024, "M", 1), (2024, "A", 2)]
    )
    assert old_files < set(warehouse.read(FACT_EDUCATION.name).inputFiles())

    assert education.append_year(warehouse, 2023)["fact"] == 0
    assert warehouse.read(FACT_EDUCATION.name).count() == 2


@pytest.mark.parametrize("match", ["name", "full"])
def test_append_year_reuses_match_mode_of_initial_load(warehouse, match):
    load_returns(
        warehouse, [make_school_return(), make_school_return("Vale")], match=match
    )
    before = collect_star_tables(warehouse)
    education.append_year(warehouse, 2024)
    assert collect_star_tables(warehouse) == before


def test_duplicate_dimension_key_aborts_load(spark, warehouse):
    load_returns(warehouse, [make_school_return(year=2023)])
    warehouse.declare(DIM_SCHOOL).append(
        make_df(spark, [(1, "Twin")], DIM_SCHOOL.schema)
    )
    before = collect_star_tables(warehouse)
    layers.rebuild_staging(
        warehouse, "education", make_landing_df(spark, [make_school_return("Cove")])
    )

    with pytest.raises(ConstraintViolation, match=r"dim_school unique \(school_key\)"):
        education.append_year(warehouse, 2024)

    assert collect_star_tables(warehouse) == before


def test_dashboard_jobs_read_star_without_landing_or_staging(
    spark, warehouse, delivery
):
    education.build_warehouse(warehouse, delivery, match="full")
    warehouse.reset(["landing", "staging"])
    tables = warehouse.table_names()

    assert collect_tuples(jobs.headline_metrics(spark, warehouse.location)) == [
        (3, 665, 113.5, "36.9%")
    ]
    assert collect_tuples(jobs.lga_options(spark, warehouse.location, 2023)) == [
        ("Moor", 1)
    ]
    assert jobs.school_detail(spark, warehouse.location).count() == 2
    assert ("ratio_by_lga", "Vale", 300.0) in collect_multiset(
        jobs.refresh_dashboard(spark, warehouse.location)
    )
    assert warehouse.table_names() == tables


def test_compaction_recovers_from_failure_and_preserves_staged_rows(
    spark, warehouse, monkeypatch
):
    landing_df = make_landing_df(
        spark,
        [
            make_school_return(),
            make_school_return(),
            make_school_return(None),
            make_school_return(None),
            make_school_return("harbour"),
        ],
    )
    layers.land_domains(warehouse, {"education": landing_df})

    fail_before_commit(monkeypatch, education.LANDING)
    with pytest.raises(Stop):
        layers.compact_landing(warehouse, "education")
    assert warehouse.read(education.LANDING).count() == 5

    assert [layers.compact_landing(warehouse, "education") for _ in range(2)] == [3, 3]
    assert collect_multiset(
        stage_education(warehouse.read(education.LANDING))
    ) == collect_multiset(stage_education(landing_df))


def test_invalid_row_quarantines_its_entire_file_only(spark, warehouse):
    lgas_by_file = {
        "good": ["", " " + "x" * 50],
        "null": ["Vale", None],
        "long": ["Vale", "x" * 51],
    }
    returns = [
        make_school_return(lga, source_file=name)
        for name, lgas in lgas_by_file.items()
        for lga in lgas
    ]

    validation_df = education.stage_or_quarantine_files(
        warehouse, stage_education(make_landing_df(spark, returns))
    )

    assert collect_multiset(validation_df) == Counter(
        [
            ("good", 2, 0, 0, True, 2),
            ("null", 2, 1, 0, False, 0),
            ("long", 2, 0, 1, False, 0),
        ]
    )
    rejected_df = warehouse.read(education.REJECTED_FILES).select("source_file")
    assert collect_multiset(rejected_df) == {("null",): 2, ("long",): 2}


def test_dashboard_refresh_reflects_filters_and_reloaded_star(warehouse, delivery):
    education.build_warehouse(warehouse, delivery, [2024], match="full")

    stored.refresh_dashboard(warehouse, lgas=["Vale"])

    assert collect_tuples(warehouse.read(stored.HEADLINE)) == [(3, 665, 113.5, 36.9)]
    assert collect_multiset(warehouse.read(stored.LGA_OPTIONS)) == Counter(
        [("Harbour", 1), ("Vale", 2)]
    )
    assert collect_tuples(warehouse.read(stored.RATIO_BY_LGA)) == [("Vale", 300.0)]
    assert collect_tuples(warehouse.read(stored.OWNERSHIP_COUNTS)) == [("Private", 1)]
    assert warehouse.read(stored.SCHOOL_DETAIL).count() == 1

    load_returns(warehouse, [make_school_return()])
    stored.refresh_dashboard(warehouse, lgas=[])

    assert collect_multiset(stored.read_dashboard_metrics(warehouse)) == Counter(
        [
            ("headline", "total_schools", 1.0),
            ("headline", "total_students", 400.0),
            ("headline", "avg_student_teacher_ratio", 20.0),
            ("headline", "avg_female_enrollment_pct", 50.0),
        ]
    )


def test_school_view_prunes_partitions_by_year(warehouse):
    load_returns(
        warehouse,
        [make_school_return(pupils=1, year=2023), make_school_return(pupils=2)],
    )

    views = {
        year: stored.read_school_view(warehouse, year) for year in (None, 2023, 1999)
    }

    enrollment_by_year = {
        year: sorted(collect_tuples(view_df.select("enrollment_total")))
        for year, view_df in views.items()
    }
    assert enrollment_by_year == {None: [(1,), (2,)], 2023: [(1,)], 1999: []}
    assert "PartitionFilters: [isnotnull(date_key" in run_and_get_plan(views[2023])


def test_school_view_is_queryable_in_sql_and_unpersisted_on_exit(spark, warehouse):
    load_returns(warehouse, [make_school_return(), make_school_return("Vale")])

    stored.register_school_view(warehouse, "schools")
    assert spark.sql("SELECT sum(enrollment_total) FROM schools").first()[0] == 1600

    with stored.cached_school_view(warehouse) as view_df:
        assert view_df.storageLevel.useMemory
    assert not view_df.storageLevel.useMemory


def test_dashboard_averages_school_ratios_and_rounds_half_even(spark):
    returns = [
        make_school_return(name="A", pupils=2001, teachers=100, enrollment_female=None),
        make_school_return(name="B", pupils=2004, teachers=100, enrollment_female=1007),
    ]
    view_df = make_counted_view(spark, returns)
    assert collect_tuples(dashboard.ratio_by_lga(view_df)) == [("Harbour", 20.02)]
    assert collect_tuples(dashboard.format_headline_metrics(view_df)) == [
        (2, 4005, 20.0, "50.2%")
    ]


def test_empty_ownership_filter_returns_no_rows(spark):
    assert dashboard.filter_schools(
        make_counted_view(spark, [make_school_return()]), ownerships=[]
    ).isEmpty()


def test_aggregates_count_join_fan_out_without_materializing_it(spark):
    view_df = make_counted_view(
        spark, [make_school_return(f"Area {i}") for i in range(3000)]
    )
    assert view_df.count() == 3000
    assert dashboard.format_headline_metrics(view_df).first().total_schools == 3000**2
