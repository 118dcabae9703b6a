"""Tests for the DataFrame utilities shared by the operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from starhouse.llm.frames import bounded_sample, salted_join_groups
from tests.helpers import collect_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, -1, id div 6)"))
    groups_df = df.groupBy("key").agg(count("*").alias("size")).filter("key < 4000")

    joined_df = salted_join_groups(df, groups_df, "key", "left")

    assert collect_multiset(joined_df) == collect_multiset(
        df.join(groups_df, "key", "left")
    )
    assert (
        max(collect_multiset(joined_df.select(spark_partition_id(), "size")).values())
        < 10_000 / 3
    )


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    kind = when(col("id") < 3, 1).when(col("id") > 9, 2)
    df = spark.range(5000).withColumn("kind", kind)
    first_df, second_df = (
        bounded_sample(df.repartition(n), "id", 10, col("kind")) for n in (1, 7)
    )
    assert collect_multiset(first_df.select("stratum")) == {
        (1,): 3,
        (2,): 10,
    } and collect_multiset(first_df) == collect_multiset(second_df)


def test_samples_stratum_containing_only_duplicates(spark):
    duplicates_df = spark.range(100_000).withColumn("value", col("id") % 2)
    assert bounded_sample(duplicates_df, "value", 10, lit("all")).count() == 2
