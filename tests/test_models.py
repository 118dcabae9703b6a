"""Tests for the ML models, compared with NumPy or with simple baselines on a holdout year."""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starhouse import schemas
from starhouse.functions.periods import MONTH_NAMES
from starhouse.models import forecast, school_type, segments, staffing, suspicion
from starhouse.operators.returns import current_returns
from starhouse.operators.staging import stage_revenue
from starhouse.queries.returns import CURRENT_SCHOOL_RETURNS_SQL
from starhouse.queries.staging import STAGE_REVENUE_SQL
from starhouse.sources.extracts import read_extract
from tests.extracts import run_sql
from tests.helpers import (
    collect_multiset,
    make_df,
    make_revenue_row,
    make_landing_df,
    make_school_return,
    collect_tuples,
)

SCHOOL_KEY = ["lga", "school_name"]


def read_current_returns(data_dir):
    return run_sql(data_dir, CURRENT_SCHOOL_RETURNS_SQL).to_pandas()


def current(spark, rows):
    return current_returns(make_landing_df(spark, rows))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def series(sample_dir):
    """Return the sample's school returns as dicts, grouped into one list per school."""
    query = f"FROM ({CURRENT_SCHOOL_RETURNS_SQL}) ORDER BY lga, school_name, year"
    returns_by_school = {}
    for row in run_sql(sample_dir, query).to_pylist():
        returns_by_school.setdefault((row["lga"], row["school_name"]), []).append(row)
    return list(returns_by_school.values())


@pytest.mark.parametrize("rooms", [lambda n: 7, lambda n: 3 * n + 1])
def test_staffing_fit_is_empty_when_classrooms_are_constant_or_collinear(spark, rooms):
    rows = [
        make_school_return(pupils=41 * n, teachers=n % 9 + 1, classrooms=rooms(n))
        for n in range(1, 200)
    ]
    assert staffing.fit_staffing(make_landing_df(spark, rows)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 8, 50])
def test_singular_fits_are_rejected_despite_rounding_error(spark, partitions):
    rng = random.Random(partitions)
    feature_generators = {
        **{
            f"{rooms} rooms": lambda n, rooms=rooms: (n, rooms)
            for rooms in (7, 13, 29, 31)
        },
        **{
            f"{pupils} pupils": lambda n, pupils=pupils: (pupils, n)
            for pupils in (7, 29, 333)
        },
        "collinear": lambda n: (41 * n + 1000, 3 * n + 1),
        "sound": lambda n: (n, n % 17),
    }
    samples = (
        (label, generate(rng.randrange(1, 999)))
        for label, generate in [*feature_generators.items()] * 200
    )
    rows = [
        make_school_return(
            pupils=pupils,
            teachers=rng.randrange(1, 50),
            classrooms=rooms,
            school_type=label,
        )
        for label, (pupils, rooms) in samples
    ]
    fits_df = staffing.fit_staffing(
        make_landing_df(spark, rows).repartition(partitions)
    )
    assert collect_tuples(fits_df.select("school_type")) == [("sound",)]


def test_target_year_labels_do_not_leak_into_predictions(spark, data_dir):
    returns_df = current_returns(read_extract(spark, data_dir, "education_raw"))
    masked_df = returns_df.withColumn(
        "school_type", when(col("year") < 2024, col("school_type"))
    )
    with_labels, without_labels = (
        collect_multiset(school_type.predict_school_type(df, 2024).drop("school_type"))
        for df in (returns_df, masked_df)
    )
    assert with_labels == without_labels
    assert {predicted for *_, predicted in without_labels} <= set(
        school_type.SCHOOL_TYPES
    )


def test_school_type_prediction_requires_at_least_one_training_row(spark):
    null_row = make_school_return(pupils=None, teachers=None, classrooms=None)
    for rows, expected in [
        ([null_row], None),
        ([null_row, {**null_row, "year": 2023}], "Primary"),
    ]:
        predictions_df = school_type.predict_school_type(current(spark, rows), 2024)
        assert predictions_df.first().predicted_type == expected


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_school_sizes_get_one_segment_each(spark, kinds):
    sizes = [100] * 300 + [100 * 2**i for i in range(kinds)]
    rows = [
        make_school_return(name=str(n), pupils=size) for n, size in enumerate(sizes)
    ]
    assignments = segments.segment_schools(current(spark, rows), 2024).collect()
    assert {row.segment for row in assignments} == set(range(1, kinds + 1))
    assert max(row.distance for row in assignments) < 1e-9


def test_forecast_is_robust_to_outliers_and_ignores_budget_year_data(spark):
    def true_revenue(growth, year, month):
        return (
            10**9 * growth ** (year - 2019 + month / 12) * (1.2 if month == 11 else 1)
        )

    growth_by_lga = {"Harbour": 1.1, "Vale": 0.95, "Moor": 1.0}
    outlier_factors = {(2023, 10): 10, (2021, 3): 0.1, (2022, 5): -1, (2024, 0): 1000}
    rows = [
        make_revenue_row(
            lga,
            int(true_revenue(growth, year, m) * outlier_factors.get((year, m), 1)),
            name,
            year,
        )
        for lga, growth in growth_by_lga.items()
        for year in range(2019, 2025)
        for m, name in enumerate(MONTH_NAMES)
    ]
    rows += [
        make_revenue_row("Newcomer", month=name, year=2023) for name in MONTH_NAMES
    ]

    forecast_df = forecast.forecast_revenue(
        stage_revenue(make_df(spark, rows, schemas.REVENUE)), 2024
    )

    assert {
        (row.lga, row.year_month): row.forecast for row in forecast_df.collect()
    } == {
        (lga, f"2024-{m + 1:02d}"): pytest.approx(
            true_revenue(growth, 2024, m), rel=0.005
        )
        for lga, growth in growth_by_lga.items()
        for m in range(12)
    }


# Synthetic perturbations applied to a school's returns from 2022 onwards.
LINKAGE_PERTURBATIONS = {
    "misspelt": lambda row: {
        "school_name": row["school_name"][:2] + row["school_name"][3:]
    },
    "upgraded": lambda row: {
        "school_name": " ".join(row["school_name"].split()[:2]) + " College",
        "school_type": "Senior Secondary",
    },
    "moved": lambda row: {"lga": "Newly Drawn Area"},
    "renamed": lambda row: {"school_name": row["school_name"][::-1]},
}


def generate_renamed_schools(num_schools):
    """Generate one list of returns per synthetic school, all in one LGA and renamed in 2024."""
    rng = random.Random(num_schools)

    def generate_returns():
        old_name, new_name = (
            "".join(rng.choices(letters, k=9)) for letters in ("abcdefghi", "rstuvwxyz")
        )
        pupils = rng.randrange(300, 900)
        teachers = rng.randrange(10, 90)
        female_pupils = rng.randrange(pupils)
        female_teachers = rng.randrange(teachers)
        counts = {
            "teachers": teachers,
            "teachers_male": teachers - female_teachers,
            "teachers_female": female_teachers,
            "enrollment_female": female_pupils,
            "classrooms": rng.randrange(5, 60),
        }
        for year, name in ((2022, old_name), (2023, old_name), (2024, new_name)):
            size = pupils + rng.randrange(pupils // 40)
            yield make_school_return(
                "Harbour",
                name,
                year,
                size,
                enrollment_male=size - female_pupils,
                **counts,
            )

    return [list(generate_returns()) for _ in range(num_schools)]


@pytest.mark.parametrize("peers", [1, 29, 31])
def test_outlier_ratios_are_flagged_for_rare_school_types(spark, peers):
    rows = [make_school_return(name=str(n), pupils=390 + n % 21) for n in range(200)]
    rows[:peers] = [{**row, "school_type": "Rare"} for row in rows[:peers]]
    rows[0] = make_school_return(name="Odd", pupils=4001, school_type="Rare")

    outlier = (
        suspicion.score_returns(current(spark, rows))
        .where("school_name = 'Odd'")
        .first()
    )

    assert "odd_staffing" in outlier.reasons and "odd_class_size" in outlier.reasons


# Synthetic anomalies. Each takes a return and the previous one and gives the fields to override.
ANOMALY_INJECTORS = {
    "enrollment_jump": lambda row, _: {
        name: 2 * row[name] for name in schemas.COUNT_COLUMNS[:3]
    },
    "teachers_jump": lambda row, _: {
        name: 3 * row[name] for name in schemas.COUNT_COLUMNS[3:6]
    },
    "total_above_parts": lambda row, _: {
        "enrollment_total": row["enrollment_total"] * 3 // 2
    },
    "repeats_last_return": lambda _, previous: {
        name: previous[name] for name in schemas.COUNT_COLUMNS
    },
}


def test_injected_anomalies_score_high_with_expected_reason(spark, series):
    eligible = [
        rows
        for rows in series
        if len(rows) > 3 and all(map(rows[-1].get, schemas.COUNT_COLUMNS))
    ]
    sampled = random.Random(2).sample(eligible, len(eligible) // 8)
    returns_by_key = {
        (r["lga"], r["school_name"], r["year"]): r for rows in series for r in rows
    }
    anomalies = {}
    for i, (*_, previous, latest) in enumerate(sampled):
        key, reason = (latest["lga"], latest["school_name"], latest["year"]), list(
            ANOMALY_INJECTORS
        )[i % 4]
        returns_by_key[key], anomalies[key] = {
            **latest,
            **ANOMALY_INJECTORS[reason](latest, previous),
        }, reason

    scores_pdf = suspicion.score_returns(
        current(spark, list(returns_by_key.values()))
    ).toPandas()

    scores_pdf = scores_pdf.set_index([*SCHOOL_KEY, "year"])
    assert sorted(scores_pdf.index) == sorted(returns_by_key)
    percentile_ranks = scores_pdf.suspicion_score.rank(pct=True)
    assert np.mean([percentile_ranks[key] > 0.85 for key in anomalies]) >= 0.9
    assert (
        np.mean(
            [reason in scores_pdf.reasons[key] for key, reason in anomalies.items()]
        )
        >= 0.9
    )
