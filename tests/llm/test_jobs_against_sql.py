"""Tests that compare corpus jobs with their SQL equivalents, where one exists."""

from __future__ import annotations

import duckdb
import pytest

from starhouse.llm import queries
from tests.helpers import collect_tuples


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, id="search"
        ),
        pytest.param(
            queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, id="copies"
        ),
        pytest.param(
            queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, id="passages"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    result_df = job(spark, sample_dir)

    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert sorted(collect_tuples(result_df)) == sorted(expected.fetchall())
