"""Tests for shuffle volume and storage layout when loads are planned for large inputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id, udf

from starhouse import schemas
from starhouse.operators import joins
from starhouse.operators.ordering import with_positions
from starhouse.operators.returns import current_returns
from starhouse.operators.staging import range_partition, stage_domains, stage_education
from starhouse.plans import domain_facts, education, layers
from starhouse.streaming.batches import replay_as_stream
from tests.helpers import (
    collect_multiset,
    make_domain_dfs,
    make_facility_return,
    run_and_get_plan,
    make_df,
    make_revenue_row,
    make_landing_df,
    make_school_return,
    count_shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_yearly_returns(num_lgas=40, schools_per_lga=10):
    """Generate synthetic school returns in ingestion order: by year, then by LGA."""
    return [
        make_school_return(
            f"Area {lga_index:02d}",
            f"School {school_index}",
            year,
            pupils=400 + 20 * school_index,
        )
        for year in (2022, 2023, 2024)
        for lga_index in range(num_lgas)
        for school_index in range(schools_per_lga)
    ]


def test_merge_on_read_shuffles_only_updated_rows(spark, warehouse):
    table = warehouse.table("dwh.numbers")
    table.replace(spark.range(5000).withColumn("state", lit("old")))
    table.amend(spark.range(10).withColumn("state", lit("new")), ["id"])

    assert collect_multiset(table.read().select("state")) == {
        ("old",): 4990,
        ("new",): 10,
    }
    assert count_shuffled_rows(table.read()) < 100


@pytest.mark.parametrize("words", [1, 2**21])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    keys = [(text, number) for text in ("a", "", None) for number in (*range(40), None)]
    left_df = make_df(spark, keys * 2, "text string, number long")
    right_df = make_df(spark, keys[::2] * 2, "text string, number int")

    assert collect_multiset(
        joins.anti_join_large_left(left_df, right_df, ["text", "number"])
    ) == dict.fromkeys(keys[1::2], 2)


def test_staging_keeps_rows_clustered_by_lga(spark):
    staged_df = stage_education(
        range_partition(make_landing_df(spark, generate_yearly_returns() * 2))
    )
    lga_partition_counts = collect_multiset(
        staged_df.select("lga", spark_partition_id())
    )
    assert sum(lga_partition_counts.values()) == 1200
    assert len(lga_partition_counts) < 40 + 8


def test_current_returns_sorts_once_and_partitions_by_school(spark):
    current_df = current_returns(
        make_landing_df(spark, generate_yearly_returns() * 2), by_school=True
    )
    school_partition_counts = collect_multiset(
        current_df.select("lga", "school_name", spark_partition_id())
    )
    assert list(school_partition_counts.values()) == [3] * 400
    assert run_and_get_plan(current_df).count(" Sort [") == 1


def test_ranking_low_cardinality_column_avoids_shuffle(spark):
    ranked_df = with_positions(
        make_landing_df(spark, generate_yearly_returns()), ["year"], "enrollment_total"
    )
    expected = {
        (400 + 20 * school_index, 40 * school_index): 120 for school_index in range(10)
    }
    assert collect_multiset(ranked_df.select("enrollment_total", "below")) == expected
    assert count_shuffled_rows(ranked_df) == 0


def test_staged_files_are_sorted_by_lga_school_and_year(spark, warehouse, tmp_path):
    layers.rebuild_staging(
        warehouse, "education", make_landing_df(spark, generate_yearly_returns())
    )

    rows_per_file = [
        pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    keys_per_file = [
        [(row["lga"], row["school_name"], row["year"]) for row in rows]
        for rows in rows_per_file
    ]
    assert sum(map(len, keys_per_file)) == 1200
    assert all(keys == sorted(keys) for keys in keys_per_file)


def test_semi_join_above_broadcast_threshold_shuffles_only_matching_rows(spark):
    matched_df = joins.semi_join(
        spark.range(5000), spark.range(0, 6000, 500), ["id"], max_bytes=0
    )
    assert collect_multiset(matched_df) == {
        (row_id,): 1 for row_id in range(0, 5000, 500)
    }
    assert count_shuffled_rows(matched_df) < 100


def test_load_domain_facts_evaluates_staged_rows_once(spark, warehouse):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda _: evaluation_count.add(1) is None, "boolean"
    ).asNondeterministic()
    staged_dfs = stage_domains(
        make_domain_dfs(
            spark,
            generate_yearly_returns(1, 2),
            [make_facility_return()],
            [make_revenue_row()],
        )
    )
    staged_dfs["education"] = staged_dfs["education"].filter(counting_udf("lga"))
    dim_lga_df = make_df(
        spark, [(1, "Area 00"), (2, "Harbour")], schemas.DIM_LGA.schema
    )

    counts = domain_facts.load_domain_facts(warehouse, staged_dfs, dim_lga_df)

    assert counts["dwh.fact_school"] == evaluation_count.value == 6


def test_lga_dimension_join_does_not_shuffle_fact_table(spark, warehouse):
    layers.rebuild_staging(
        warehouse, "education", make_landing_df(spark, generate_yearly_returns())
    )
    education.load_star(warehouse, match="full")

    star_df = layers.read_star(warehouse, schemas.FACT_EDUCATION)

    assert "hashpartitioning(lga_key" not in run_and_get_plan(star_df)
    assert collect_multiset(star_df.select("lga_name")) == {
        (f"Area {lga_index:02d}",): 30 for lga_index in range(40)
    }


def test_stream_replay_emits_each_row_once_without_partitioned_write(
    spark, monkeypatch, tmp_path
):
    original_parquet = DataFrameWriter.parquet
    partition_by_args = []
    batches = []

    def spy_parquet(writer, path, **options):
        partition_by_args.append(options.get("partitionBy"))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    stream_df = replay_as_stream(spark.range(0, 90, numPartitions=1), 3)
    stream_writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_multiset(batch_df))
    )
    stream_writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()

    assert batches == [
        {(row_id,): 1 for row_id in range(batch_id, 90, 3)} for batch_id in range(3)
    ]
    assert partition_by_args and not any(partition_by_args)
