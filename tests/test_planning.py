"""Tests for teacher, budget and grant allocation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starhouse.analytics import planning
from starhouse.analytics.planning import GrantRules, PlanningNorms
from starhouse.queries.planning import PUBLIC_SCHOOLS_SQL, capped_grant_allocation
from tests.extracts import run_sql
from tests.helpers import (
    collect_multiset,
    make_df,
    make_landing_df,
    make_school_return,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def allocate_grants_by_bisection(sizes, rules):
    low, high = 0.0, float(rules.ceiling)
    for _ in range(200):
        rate = (low + high) / 2
        grants = np.clip(
            rate * np.array(sizes, dtype=float), rules.floor, rules.ceiling
        )
        low, high = (rate, high) if grants.mean() < rules.average else (low, rate)
    return grants.tolist()


def test_surplus_at_one_school_does_not_offset_shortfall_at_another(spark):
    rows = [
        make_school_return(pupils=101, teachers=1, classrooms=-1),
        make_school_return(pupils=100, teachers=30, classrooms=1),
        make_school_return(teachers=None, classrooms=None),
    ]
    shortfall_df = planning.compute_shortfall(
        make_landing_df(spark, rows), PlanningNorms(10, 20)
    )
    assert collect_tuples(shortfall_df) == [("Harbour", 3, 10, 20, 4)]


def test_transfers_match_per_teacher_reference_implementation(spark):
    rng = random.Random(1)
    surpluses = {f"School {n}": rng.randint(-16, 12) for n in range(400)}
    rows = [
        make_school_return(name=name, teachers=16 + surplus)
        for name, surplus in surpluses.items()
    ]
    rows += [
        make_school_return(teachers=-1),
        make_school_return(teachers=None),
        make_school_return(teachers=0, school_type=None),
    ]
    rows += [
        make_school_return("Only Spare", teachers=99),
        make_school_return("Only Short", teachers=0),
    ]

    def build_queue(sign):
        ranked_schools = sorted(
            (-sign * surplus, name) for name, surplus in surpluses.items()
        )
        return [
            name
            for negated_count, name in ranked_schools
            for _ in range(-negated_count)
        ]

    transfers_df = planning.plan_teacher_transfers(make_landing_df(spark, rows))

    expected = Counter(zip(build_queue(1), build_queue(-1)))
    assert collect_multiset(transfers_df) == Counter(
        ("Harbour", "Primary", *pair, n) for pair, n in expected.items()
    )


@pytest.mark.parametrize("budget", [1, 1000, 2**62 + 12345])
def test_apportioned_amounts_are_exact_for_any_budget_size(spark, budget):
    sizes = {f"School {n}": [7, 7, 50, 1201][n % 4] for n in range(150)}
    schools_df = make_landing_df(
        spark,
        [make_school_return(name=name, pupils=size) for name, size in sizes.items()],
    )

    allocations_df = planning.apportion_budgets(
        schools_df, make_df(spark, [("Harbour", budget)], "lga string, lga_budget long")
    )

    quotas = {
        name: divmod(budget * size, sum(sizes.values())) for name, size in sizes.items()
    }
    unallocated = budget - sum(base_amount for base_amount, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda name: (-quotas[name][1], name))[:unallocated]
    amounts = dict(collect_tuples(allocations_df.select("school_name", "amount")))
    assert amounts == {
        name: base_amount + (name in rounded_up)
        for name, (base_amount, _) in quotas.items()
    }
    assert sum(amounts.values()) == budget


@pytest.mark.parametrize(
    ("sizes", "rules"),
    [
        ([300], GrantRules()),
        ([1, 1, 10**9], GrantRules()),
        ([100, 400, 400, 1600, 6400], GrantRules()),
        (list(range(1, 3000, 7)), GrantRules(7.5, 0, 9.25)),
        ([3, 7, 11], GrantRules(10, 10, 30)),
        ([3, 7, 11], GrantRules(30, 10, 30)),
        ([3, 7, 11], GrantRules(10, 10, 10)),
    ],
)
def test_capped_grants_match_bisection_reference(spark, sizes, rules):
    rows = [
        make_school_return(name=f"{n:04d}", pupils=size) for n, size in enumerate(sizes)
    ]
    grants = sorted(
        collect_tuples(
            planning.allocate_capped_grants(make_landing_df(spark, rows), rules)
        )
    )
    assert [row[-1] for row in grants] == pytest.approx(
        allocate_grants_by_bisection(sizes, rules), rel=1e-9
    )


@pytest.mark.parametrize("extracts", ["sample_dir", "awkward_dir"])
def test_grant_job_allocates_full_fund_across_all_public_schools(
    spark, request, extracts
):
    data_dir = request.getfixturevalue(extracts)
    sizes = sorted(
        run_sql(data_dir, PUBLIC_SCHOOLS_SQL)["enrollment_total"].to_pylist()
    )
    grants = sorted(
        row.grant_amount for row in capped_grant_allocation(spark, data_dir).collect()
    )
    assert grants == pytest.approx(
        allocate_grants_by_bisection(sizes, GrantRules()), rel=1e-9
    )


@pytest.mark.parametrize("fund_pct", [0, 5, 10**6])
def test_equalization_spends_full_fund_to_reach_common_per_pupil_floor(spark, fund_pct):
    rng = random.Random(2)
    eligible_rows = [
        (str(n), 2024, rng.randint(1, 9), 10**9 * rng.randrange(30)) for n in range(300)
    ]
    ineligible_rows = [
        ("a", 2024, 0, 5),
        ("b", 2024, 5, None),
        ("c", 2024, 5, -1),
        ("d", 2023, 5, 5),
    ]
    totals_df = make_df(
        spark,
        eligible_rows + ineligible_rows,
        "lga string, year long, pupils long, revenue long",
    )

    grants_pdf = planning.allocate_equalization_grants(
        totals_df, 2024, fund_pct
    ).toPandas()

    assert sorted(grants_pdf.lga) == sorted(lga for lga, *_ in eligible_rows)
    assert grants_pdf.grant_amount.sum() == pytest.approx(
        grants_pdf.revenue.sum() * fund_pct / 100
    )
    funding_per_pupil = (
        grants_pdf.revenue + grants_pdf.grant_amount
    ) / grants_pdf.pupils
    assert funding_per_pupil[grants_pdf.grant_amount != 0].to_numpy() == pytest.approx(
        funding_per_pupil.min()
    )


def test_grant_rules_reject_out_of_range_average():
    with pytest.raises(ValueError, match="between the floor and the ceiling"):
        GrantRules(average=3_000_000)
