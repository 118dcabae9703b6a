"""Tests that compare sketch-based estimates and stratified samples with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from starhouse.analytics import estimates
from starhouse.operators.returns import current_returns
from starhouse.operators.staging import stage_education
from starhouse.plans.dashboard import refresh_school_counts
from starhouse.session import materialize
from starhouse.sources.extracts import read_extract
from tests.helpers import collect_multiset, collect_tuples


@pytest.fixture(scope="module")
def returns(spark, sample_dir, awkward_dir):
    """Sample and edge-case school returns, plus an LGA large enough to exceed sketch capacity."""
    large_lga_df = spark.range(60_000, numPartitions=5).select(
        lit("Capital").alias("lga"),
        format_string("School %d", col("id") % 40_000).alias("school_name"),
        (col("id") * col("id") % 9973).alias("enrollment_total"),
        lit(7).alias("teachers_total"),
        when(col("id") < 25_000, 2024).otherwise(2023).alias("year"),
    )
    extract_dfs = [
        read_extract(spark, directory, "education_raw")
        for directory in (sample_dir, awkward_dir)
    ]
    return materialize(
        extract_dfs[0]
        .union(extract_dfs[1])
        .unionByName(large_lga_df, allowMissingColumns=True)
    )


def test_approx_school_counts_are_within_tolerance_for_all_grouping_sets(
    warehouse, returns
):
    staged_df = stage_education(returns)
    schools_by_group = defaultdict(set)
    for lga, name, year in collect_tuples(
        staged_df.select("lga", "school_name", "year").dropna()
    ):
        for group in [(lga, year), (lga, None), (None, year), (None, None)]:
            schools_by_group[group].add((lga, name))

    actual = {
        (lga, year): n
        for lga, year, n in collect_tuples(refresh_school_counts(warehouse, staged_df))
    }

    assert actual == {
        group: pytest.approx(len(schools), rel=0.03)
        for group, schools in schools_by_group.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_error(returns):
    staged_df = stage_education(returns)
    ratios_by_group = defaultdict(list)
    for lga, year, ratio in collect_tuples(
        staged_df.select("lga", "year", "student_teacher_ratio").dropna()
    ):
        ratios_by_group[lga, year].append(ratio)
        ratios_by_group[None, year].append(ratio)

    quantile_rows = estimates.estimate_ratio_quantiles(staged_df).collect()

    assert {(r.lga, r.year): r.row_count for r in quantile_rows} == {
        g: len(v) for g, v in ratios_by_group.items()
    }
    for row in quantile_rows:
        sorted_ratios = sorted(ratios_by_group[row.lga, row.year])
        size = row.row_count
        for name, probability in estimates.QUANTILES.items():
            min_rank = math.floor((probability - 0.01) * size)
            max_rank = math.ceil((probability + 0.01) * size)
            assert row[name] in sorted_ratios[max(min_rank, 1) - 1 : max_rank]


def test_sample_covers_every_stratum_without_bias(returns):
    current_df = current_returns(returns)
    strata = defaultdict(list)
    for row in current_df.filter("year = 2024").collect():
        strata[row.lga, row.ownership].append(row)

    sample = estimates.sample_schools_for_inspection(current_df, 2024).collect()

    sample_counts = Counter((row.lga, row.ownership) for row in sample)
    assert sample_counts == {
        stratum: math.ceil(len(rows) / 20) for stratum, rows in strata.items()
    }
    for row in sample:
        size = len(strata[row.lga, row.ownership])
        assert (row.stratum_size, row.weight) == (
            size,
            size / sample_counts[row.lga, row.ownership],
        )

    def enrollment_sort_key(row):
        return (row.enrollment_total is not None, row.enrollment_total, row.school_name)

    for sort_key in (enrollment_sort_key, lambda row: row.school_name):
        percentile_ranks = {
            (row.lga, row.school_name): (rank + 0.5) / len(rows)
            for rows in strata.values()
            for rank, row in enumerate(sorted(rows, key=sort_key))
        }
        mean_rank = sum(
            percentile_ranks.pop((row.lga, row.school_name)) for row in sample
        ) / len(sample)
        assert mean_rank == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))


def test_sample_depends_on_seed_but_not_row_order(returns):
    current_df = materialize(current_returns(returns))
    sample = collect_multiset(
        estimates.sample_schools_for_inspection(current_df, 2024, seed=1)
    )
    assert (
        collect_multiset(
            estimates.sample_schools_for_inspection(
                current_df.repartition(3), 2024, seed=1
            )
        )
        == sample
    )
    assert (
        collect_multiset(
            estimates.sample_schools_for_inspection(current_df, 2024, seed=2)
        )
        != sample
    )
