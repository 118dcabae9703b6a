"""Tests for the partitioned window alternatives against plain Python, with groups spanning many partitions."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from starhouse.operators import ordering
from starhouse.operators.ordering import RunningAggregate
from tests.helpers import collect_multiset, run_and_get_plan, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, id long, value long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    teams = ["hot"] * 6 + [None, None, "a", "b", ""]
    values = [None, *range(-20, 20)]
    records = [(rng.choice(teams), n, rng.choice(values)) for n in range(900)]
    records += [
        ("alone", 900, 5),
        ("blank", 901, None),
        ("pair", 902, 1),
        ("pair", 903, 4),
    ]
    rng.shuffle(records)
    return records


def group_values_by_team(rows):
    values_by_team = defaultdict(list)
    for team, _, value in rows:
        if value is not None:
            values_by_team[team].append(value)
    return values_by_team


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, rows, partitions
):
    df = make_df(spark, rows, SCHEMA).repartition(partitions)
    numbered_df = ordering.with_row_number(
        df, "n", ordering.ascending("team", "id"), start=2**40
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    assert collect_multiset(numbered_df) == Counter(
        (n, *row) for n, row in enumerate(sorted_rows, 2**40)
    )


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark, rows):
    numbered_df = ordering.with_row_number(
        make_df(spark, rows, SCHEMA).repartition(20, "team"), "n"
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(
        range(1, len(rows) + 1)
    )


def test_running_aggregates(spark, rows):
    result_df = ordering.with_running_aggregates(
        make_df(spark, rows, SCHEMA),
        ["team"],
        [desc("id")],
        so_far=RunningAggregate(F.sum, col("value")),
        lowest_before=RunningAggregate(F.min, col("value"), "before"),
        highest=RunningAggregate(F.max, col("value"), "all"),
    )

    def compute_expected_row(team, row_id, value):
        non_null = [(n, v) for t, n, v in rows if t == team and v is not None]
        frame_values = [v for n, v in non_null if n >= row_id]
        preceding_min = min((v for n, v in non_null if n > row_id), default=None)
        group_max = max((v for _, v in non_null), default=None)
        return (
            team,
            row_id,
            value,
            sum(frame_values) if frame_values else None,
            preceding_min,
            group_max,
        )

    assert collect_multiset(result_df) == Counter(
        compute_expected_row(*row) for row in rows
    )


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(8000).withColumn("team", lit("hot"))
    result_df = ordering.with_running_aggregates(
        skewed_df, ["team"], ["id"], n=RunningAggregate(F.sum, lit(1))
    )
    partition_sizes = Counter(
        row[0] for row in result_df.select(spark_partition_id(), "n").collect()
    )
    assert max(partition_sizes.values()) < 4000


def test_value_positions_count_smaller_equal_and_larger_values(spark, rows):
    positions_df = ordering.value_positions(
        make_df(spark, rows, SCHEMA), ["team"], "value"
    )
    assert collect_multiset(positions_df) == Counter(
        (
            team,
            value,
            sum(v < value for v in values),
            values.count(value),
            sum(v > value for v in values),
        )
        for team, values in group_values_by_team(rows).items()
        for value in set(values)
    )


def test_medians_are_exact(spark, rows):
    medians_df = ordering.medians(make_df(spark, rows, SCHEMA), ["team"], "value")
    groups = group_values_by_team(rows).items()
    assert collect_multiset(medians_df) == Counter(
        (t, statistics.median(values), len(values)) for t, values in groups
    )


def test_max_row_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, -5),
        ("a", 2, -5),
        (None, 3, None),
        (None, 4, None),
    ]
    result_df = ordering.max_row_per_key(
        make_df(spark, rows, SCHEMA), ["team"], ["value", "id"]
    )
    assert collect_multiset(result_df) == Counter([("a", 2, -5), (None, 4, None)])


def test_top_k_applies_partial_limit_before_shuffle(spark, rows):
    top_df = ordering.top_k_per_group(make_df(spark, rows, SCHEMA), ["team"], ["id"], 2)
    assert "row_number(), 2, Partial" in run_and_get_plan(top_df)
    hot_ids = sorted(n for team, n, _ in rows if team == "hot")
    assert [(r.id, r.place) for r in top_df.collect() if r.team == "hot"] == [
        *zip(hot_ids, [1, 2])
    ]


def test_repeated_rows_are_ordered_and_spread_across_partitions(spark):
    counts_df = make_df(
        spark, [("b", 20_001), ("c", 0), ("a", 2), ("d", 1000)], "name string, n long"
    )
    repeated_df = ordering.repeat_rows(counts_df, "n", ["name"])
    names, partition_ids = zip(
        *collect_tuples(repeated_df.select("name", spark_partition_id()))
    )
    assert "".join(names) == "aa" + "b" * 20_001 + "d" * 1000
    assert max(Counter(partition_ids).values()) < 5000
