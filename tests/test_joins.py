"""Tests for joins with null and skewed join keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starhouse.operators.joins import (
    anti_join_large_right,
    broadcast_if_small,
    skew_join,
    null_safe_join,
    spread,
)
from tests.helpers import collect_multiset, run_and_get_plan, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    df = make_df(spark, [("a",), (None,), ("",)], "key string")
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, id long")
    assert collect_multiset(null_safe_join(df, lookup_df, ["key"], "left")) == Counter(
        [("a", 1), (None, 2), ("", None)]
    )
    assert collect_multiset(
        null_safe_join(df, lookup_df, ["key"], "left_anti")
    ) == Counter([("",)])


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in run_and_get_plan(
        joined_df.agg(F.sum(col("id") * col("count")))
    )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, is_broadcast):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in run_and_get_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


@pytest.mark.parametrize(("max_bytes", "is_cut_down"), [(10_000, True), (1, False)])
def test_anti_join_prefilters_large_right_side_when_left_is_small(
    spark, max_bytes, is_cut_down
):
    incoming_df = make_df(
        spark, [("a", 1), ("a", None), (None, None), ("b", 1)], "key string, n long"
    )
    existing_df = make_df(
        spark, [("a", 1), ("a", 1), (None, None), ("c", 1)], "key string, n long"
    )

    unmatched_df = anti_join_large_right(
        incoming_df, existing_df, ["key", "n"], max_bytes
    )

    assert ("BroadcastHashJoin" in run_and_get_plan(unmatched_df)) == is_cut_down
    assert collect_multiset(unmatched_df) == Counter([("a", None), ("b", 1)])


def test_spread_repartitions_after_grouping_by_same_column(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    repartitioned_df = spread(spark.range(500).distinct(), "id")
    assert len(collect_multiset(repartitioned_df.select(spark_partition_id()))) == 8


@pytest.mark.parametrize("rows_per_part", [10, 10**6])
def test_skew_join_returns_each_matching_pair_once(spark, rows_per_part):
    left = [("long left", n % 7) for n in range(60)] + [
        ("long right", 1),
        ("long right", 1),
    ]
    left += [(None, n) for n in range(9)] + [("cold", 1), ("only left", 1), ("", None)]
    right = [("long left", n) for n in range(3)] + [
        ("long right", n % 5) for n in range(40)
    ]
    right += [(None, n) for n in range(9)] + [
        ("cold", 2),
        ("only right", 1),
        ("", None),
    ]

    joined_df = skew_join(
        make_df(spark, left, "key string, a long"),
        make_df(spark, right, "key string, b long"),
        "key",
        rows_per_part,
    )

    assert collect_multiset(joined_df) == Counter(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )


@pytest.mark.parametrize("flipped", [False, True])
def test_skew_join_distributes_hot_key_with_identical_rows(spark, flipped):
    duplicates_df = spark.range(4000, numPartitions=16).select(lit("hot").alias("key"))
    distinct_df = spark.range(20).withColumn("key", lit("hot"))
    join_inputs = (
        (distinct_df, duplicates_df) if flipped else (duplicates_df, distinct_df)
    )

    joined_df = skew_join(*join_inputs, "key", rows_per_part=2000)
    partition_counts = (
        joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )

    assert sum(row["count"] for row in partition_counts) == 80_000
    assert max(row["count"] for row in partition_counts) < 40_000
