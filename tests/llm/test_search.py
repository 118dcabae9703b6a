"""Tests for exact top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import operator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from starhouse.llm import search
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def run_search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    return sorted(collect_tuples(search.top_inner_products(*input_dfs, k, **options)))


@pytest.mark.parametrize(
    ("lists", "block_components"), [(1, 10**6), (2, 700), (9, 1400)]
)
def test_top_k_matches_brute_force_and_breaks_ties_by_smallest_id(
    spark, lists, block_components
):
    vectors = np.random.default_rng(lists).integers(-9, 9, (300, 7)).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 150 + [[0] * 7]))

    actual = run_search(
        spark, rows[::3], rows, 5, lists=lists, block_components=block_components
    )

    assert actual == brute_force_top_k(rows[::3], rows, 5)


def test_finds_best_candidate_with_negative_score_and_no_top_partial_score(spark):
    unbalanced_vectors = [[-1, -99], [-99, -1]] * 5
    rows = list(enumerate([*unbalanced_vectors, [-30, -30]]))
    assert run_search(spark, [(99, [1, 1])], rows, 1) == [(99, 1, 10, -60)]


def test_upper_bound_prunes_most_candidates():
    partial_scores = np.random.default_rng(0).integers(-1000, 1000, (2, 1, 5000))
    scores = partial_scores.sum(axis=0)[0]
    cutoff = np.sort(scores)[-5]

    _, selected = search._select_by_upper_bound(
        partial_scores, pa.table({"cutoff": [cutoff]})
    )

    assert (
        set(np.flatnonzero(scores >= cutoff)) <= set(selected) and len(selected) < 500
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2**29 + 1, 2]), (2, [2**29 + 3]), (3, []), (4, [5, 5, 5])]
    all_rows = [
        *valid_rows,
        valid_rows[0],
        (4, [1, 9]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    assert run_search(spark, all_rows, all_rows, 5) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        run_search(spark, [], [(1, [1])], 5)
        == run_search(spark, [(1, [1])], [], 5)
        == []
    )


def test_raises_when_scores_may_overflow(spark):
    with pytest.raises(PythonException, match="64 bits"):
        run_search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001, 0.5], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = make_df(spark, [(vector,) for vector in vectors], "v array<float>")
    actual = [
        row[0] for row in collect_tuples(df.select(search.quantise(col("v"), 256)))
    ]
    assert actual == [[255, -1, 128], [], None, None, None, None]
