"""Tests for scans and shuffles in the jobs' physical plans. Regressions here only show at scale."""

from __future__ import annotations

import re

import pytest

from starhouse.queries import (
    dashboard,
    lgas,
    metrics_star,
    planning,
    quality,
    returns,
    schools,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_field_values(plan, field_name):
    return re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        metrics_star.report_top_lgas,
        metrics_star.report_pupil_teacher_ratio,
        metrics_star.report_health_vs_revenue,
        planning.teacher_shortfall,
    ],
)
def test_year_filter_is_pushed_down_to_every_scan(plan_of, job):
    plan = plan_of(job)
    year_filters = [
        text
        for text in get_plan_field_values(plan, "PushedFilters")
        if "EqualTo(year,2024)" in text
    ]
    assert len(year_filters) == len(get_plan_field_values(plan, "ReadSchema")) > 0


def test_report_prunes_unused_columns(plan_of):
    assert get_plan_field_values(
        plan_of(metrics_star.report_top_lgas), "ReadSchema"
    ) == [
        "struct<lga:string,enrollment_total:bigint,year:bigint>",
        "struct<lga:string,year:bigint>",
        "struct<lga:string,month:string,year:bigint>",
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (quality.check_not_null, 0),
        (quality.join_fanout_audit, 1),
        (returns.current_school_returns, 1),
        (schools.worst_staffed_schools, 2),
        (lgas.health_capacity, 2),
        (lgas.revenue_trend, 3),
    ],
)
def test_job_has_expected_shuffle_count(plan_of, job, expected):
    assert count_shuffles(plan_of(job)) == expected


@pytest.mark.parametrize(
    "job", [dashboard.dashboard_cube, metrics_star.report_health_vs_revenue]
)
def test_initial_plan_does_not_broadcast_unbounded_inputs(plan_of, job):
    assert "Broadcast" not in plan_of(job)
