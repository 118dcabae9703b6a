"""Tests for current returns, corrections and school history."""

from __future__ import annotations

from collections import Counter

import pytest

from starhouse.operators.returns import change_log, current_returns, school_history
from starhouse.plans import layers, returns
from starhouse.plans.education import LANDING, STAGING
from starhouse.queries.planning import teacher_shortfall
from starhouse.schemas import CORRECTIONS
from tests.helpers import (
    Stop,
    collect_multiset,
    make_correction,
    make_df,
    make_landing_df,
    count_parquet_rows,
    make_school_return,
    fail_before_commit,
    collect_tuples,
)


def test_current_returns_keep_whole_row_from_latest_file_and_break_ties_by_counts(
    spark,
):
    rows = [
        make_school_return(pupils=900),
        make_school_return(" HARBOUR", pupils=None, source_file="b.csv"),
        make_school_return(
            name="Hill School ", pupils=-5, teachers=None, source_file="b.csv"
        ),
        make_school_return(name="hill school"),
        make_school_return(" "),
        make_school_return(name=None),
        make_school_return(year=None),
    ]
    current_df = current_returns(make_landing_df(spark, rows))
    result_df = current_df.select(
        "school_name", "enrollment_total", "student_teacher_ratio"
    )
    assert collect_multiset(result_df) == Counter(
        [("Hill School", -5, None), ("hill school", 400, 20.0)]
    )


def test_merge_is_order_independent_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    rows = [
        make_school_return(name="Kept"),
        make_school_return(name="Updated"),
        make_school_return(name="Earlier", year=2023),
    ]
    returns.store_current_returns(warehouse, make_landing_df(spark, rows))
    table = warehouse.table(returns.CURRENT_RETURNS)
    prior_year_files = {
        path for path in table.read().inputFiles() if "year=2023" in path
    }
    newer_batch = [
        make_correction(2, 20, name="Updated", pupils=None),
        make_correction(1, 20, name="Updated", pupils=1),
        make_correction(3, 20, name="Inserted", pupils=2),
        make_correction(4, 20, name=" "),
    ]
    older_batch = [
        make_correction(9, 10, name="Updated"),
        make_correction(8, 10, name="Inserted"),
        newer_batch[-1],
    ]

    fail_before_commit(monkeypatch, returns.CURRENT_RETURNS)
    with pytest.raises(Stop):
        returns.merge_corrections(warehouse, make_df(spark, newer_batch, CORRECTIONS))
    assert collect_multiset(table.read().select("outcome")) == {("kept",): 3}
    for corrections in (newer_batch, older_batch, newer_batch):
        returns.merge_corrections(warehouse, make_df(spark, corrections, CORRECTIONS))

    merged_df = table.read().select(
        "school_name", "enrollment_total", "submission_id", "outcome"
    )
    assert collect_multiset(merged_df) == Counter(
        [
            ("Kept", 400, None, "kept"),
            ("Earlier", 400, None, "kept"),
            ("Updated", None, 2, "updated"),
            ("Inserted", 2, 3, "inserted"),
        ]
    )
    assert collect_tuples(
        warehouse.read(returns.UNKEYED_CORRECTIONS).select("submission_id")
    ) == [(4,)]
    assert prior_year_files and prior_year_files < set(table.read().inputFiles())


def test_merge_writes_only_changed_rows(spark, warehouse, tmp_path):
    rows = [make_school_return(name=str(n)) for n in range(5000)]
    returns.store_current_returns(warehouse, make_landing_df(spark, rows))
    corrections_df = make_df(
        spark, [make_correction(n, 0, name=str(n)) for n in range(100)], CORRECTIONS
    )

    for expected_written in (100, 0):
        assert (
            returns.merge_corrections(warehouse, corrections_df)["written"]
            == expected_written
        )
        assert count_parquet_rows(tmp_path / "warehouse") == 5100

    merged_rows = collect_multiset(warehouse.read(returns.CURRENT_RETURNS))
    assert warehouse.table(returns.CURRENT_RETURNS).rewrite() == 5000
    assert collect_multiset(warehouse.read(returns.CURRENT_RETURNS)) == merged_rows


def test_planning_query_reflects_merged_corrections_and_new_loads(spark, warehouse):
    def get_teacher_shortfall():
        return teacher_shortfall(spark, warehouse.location).first().teachers_short

    warehouse.table(LANDING).append(
        make_landing_df(spark, [make_school_return(pupils=600)])
    )
    returns.store_current_returns(warehouse)
    assert get_teacher_shortfall() == 4
    returns.merge_corrections(
        warehouse, make_df(spark, [make_correction(1, 0, pupils=750)], CORRECTIONS)
    )
    assert get_teacher_shortfall() == 10
    warehouse.table(LANDING).append(
        make_landing_df(spark, [make_school_return(name="New", pupils=525)])
    )
    assert get_teacher_shortfall() == 11


def test_withdrawal_restores_superseded_returns_after_repeated_failures(
    spark, warehouse, monkeypatch
):
    bad_rows = [
        make_school_return(name=name, pupils=1, source_file="b.csv")
        for name in ("A", "B", "B", "D")
    ]
    rows = [make_school_return(name="A"), make_school_return(name="C"), *bad_rows]
    layers.land_domains(warehouse, {"education": make_landing_df(spark, rows)})
    layers.rebuild_staging(warehouse, "education")
    returns.store_current_returns(warehouse)
    returns.merge_corrections(
        warehouse, make_df(spark, [make_correction(1, 0, name="D")], CORRECTIONS)
    )
    files_df = make_df(spark, [("b.csv",)], "source_file string")

    for table_name in (LANDING, STAGING, returns.CURRENT_RETURNS):
        fail_before_commit(monkeypatch, table_name)
        with pytest.raises(Stop):
            returns.withdraw_files(warehouse, files_df)
    assert [
        returns.withdraw_files(warehouse, files_df)["resolved"] for _ in range(2)
    ] == [2, 0]

    current_df = warehouse.read(returns.CURRENT_RETURNS).select(
        "school_name", "source_file"
    )
    assert collect_multiset(current_df) == Counter(
        [("A", "a.csv"), ("C", "a.csv"), ("D", None)]
    )
    assert collect_multiset(warehouse.read(returns.WITHDRAWN)) == collect_multiset(
        make_landing_df(spark, bad_rows)
    )
    assert warehouse.read(LANDING).count() == warehouse.read(STAGING).count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_change_log_orders_many_corrections_to_one_return_by_timestamp(spark):
    original_df = make_landing_df(spark, [make_school_return(classrooms=0)])
    corrections = [
        make_correction(1000 - n, n, classrooms=n // 2) for n in range(1, 400)
    ]

    changes_df = change_log(original_df, make_df(spark, corrections * 2, CORRECTIONS))

    assert collect_multiset(
        changes_df.select("submission_id", "field_name", "old_value", "new_value")
    ) == Counter(
        (1000 - n, "classrooms", str(n // 2 - 1), str(n // 2)) for n in range(2, 400, 2)
    )


def test_history_spans_year_gaps_and_adds_version_when_values_revert(spark):
    ownership_by_year = {
        2019: "Public",
        2021: "Public",
        2022: None,
        2023: None,
        2024: "Public",
    }
    rows = [
        make_school_return(year=year, ownership=ownership)
        for year, ownership in ownership_by_year.items()
    ]

    history_df = school_history(current_returns(make_landing_df(spark, rows)))

    assert collect_multiset(
        history_df.drop("lga", "school_name", "school_type")
    ) == Counter(
        [
            (1, "Public", 2019, 2022, False, 2),
            (2, None, 2022, 2024, False, 2),
            (3, "Public", 2024, None, True, 1),
        ]
    )
