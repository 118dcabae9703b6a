"""Tests for LGA reports, using figures simple enough to verify by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from starhouse.analytics.lgas import compute_resource_inequality
from starhouse.analytics.revenue import find_revenue_anomalies
from starhouse.functions.periods import MONTH_NAMES
from starhouse.operators.staging import stage_revenue
from starhouse.queries.lgas import YEARLY_TOTALS_SQL, repaired_lga_totals
from starhouse.schemas import REVENUE
from tests.extracts import run_sql
from tests.helpers import collect_multiset, make_df, make_revenue_row, collect_tuples

TOTALS_SCHEMA = (
    "lga string, year long, pupils long, teachers long, health_staff long, revenue long"
)


def test_inequality_for_equal_and_fully_concentrated_resources(spark):
    lga_totals = [
        ("Harbour", 2024, 100, 4, 9, 0),
        ("Vale", 2024, 300, 12, 0, 0),
        ("No Pupils", 2024, 0, 50, 50, 50),
        ("No Figures", 2024, 500, None, -1, None),
    ]
    assert collect_multiset(
        compute_resource_inequality(make_df(spark, lga_totals, TOTALS_SCHEMA))
    ) == Counter(
        [
            (2024, "teachers", 2, 0.0, 0.0),
            (2024, "health_staff", 2, 0.75, 75.0),
            (2024, "revenue", 2, None, None),
        ]
    )


def test_detects_monthly_revenue_anomalies_and_their_causes(spark):
    month_overrides = {
        "March": [("Harbour", "March", 400, 600, 10_000, 2024)],
        "June": [
            make_revenue_row(month="June"),
            make_revenue_row(total=1001, month="June"),
        ],
        "July": [make_revenue_row(total=1500, month="July")],
        "October": [make_revenue_row(total=-1000, month="October")],
        "November": [make_revenue_row(total=None, month="November")],
    }
    rows = [
        row
        for month in MONTH_NAMES
        for row in month_overrides.get(month, [make_revenue_row(month=month)])
    ]
    rows += [
        make_revenue_row("Newcomer", 10**n, month)
        for n, month in enumerate(MONTH_NAMES[:5])
    ]

    anomalies_df = find_revenue_anomalies(
        stage_revenue(make_df(spark, rows * 2, REVENUE))
    )

    assert sorted(collect_tuples(anomalies_df)) == [
        ("Harbour", "2024-03", 10_000, 1000.0, 1, "mistyped_total"),
        ("Harbour", "2024-06", 2001, 1000.0, 2, "filed_again"),
        ("Harbour", "2024-10", -1000, 1000.0, 1, "unexplained"),
    ]


@pytest.mark.parametrize("extracts", ["sample_dir", "awkward_dir"])
def test_name_repair_merges_lgas_and_preserves_totals(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    original_pdf = run_sql(data_dir, YEARLY_TOTALS_SQL).to_pandas()

    repaired_pdf = repaired_lga_totals(spark, data_dir).toPandas()

    assert set(repaired_pdf.lga) < set(original_pdf.lga)
    actual, expected = (
        pdf.drop(columns="lga").groupby("year").sum()
        for pdf in (repaired_pdf, original_pdf)
    )
    assert actual.to_dict() == expected.to_dict()
