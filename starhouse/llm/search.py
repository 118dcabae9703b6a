"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

TPUT (Cao and Wang, 2004) finds the highest sums over several score lists. Here each slice of the
dimensions gives one list of partial inner products.

1. Take the top entries of each list. The k-th highest full score among them is a safe cutoff.
   Partial scores can be negative, so these entries are fully scored before the cutoff is chosen.
2. Fetch the entries of each list that score at least the cutoff divided by the number of lists.
   Prune entries that no list returns, or whose upper bound is below the cutoff.
3. Look up the missing partial scores of the remaining entries, and rank by the exact sums.

Queries and candidates are compared in tiles, one per pair of blocks. Only k result rows per query
and block are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starhouse.llm.batches import concat_ranges, find_runs
from starhouse.operators.joins import broadcast_if_small
from starhouse.operators.ordering import top_k_per_group
from starhouse.session import materialize_with_metric, get_shuffle_partitions

BLOCK_COMPONENTS = 2**19
SCORES_PER_BATCH = 2**20
SCORE_LIMIT = 2**61

_Entries = tuple[np.ndarray, np.ndarray]
_EntrySelector = Callable[[np.ndarray, pa.Table], _Entries]


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    lists: int = 2,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    The output columns are ``query_id``, ``rank`` (1-based), ``id_col`` and ``score``. Ids and
    components must be integers; see ``quantise``. A candidate with the same id as the query is
    skipped, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Short or empty vectors are zero-padded. Other columns are ignored, and the
    result is empty if either input is. Raises an error if scores could reach ``SCORE_LIMIT``.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive.")
    query_df, n_queries, query_dim = _prepare_vectors(queries, id_col, vector_col)
    candidate_df, n_candidates, candidate_dim = _prepare_vectors(
        candidates, id_col, vector_col
    )
    dim = max(query_dim, candidate_dim, 1)
    block_rows = max(block_components // dim, 1)
    block_counts = {
        "query_block": max(math.ceil(n_queries / block_rows), 1),
        "candidate_block": max(math.ceil(n_candidates / block_rows), 1),
    }

    def find_top_k(df: DataFrame, selector: _EntrySelector) -> DataFrame:
        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            return _search_tile(left, right, selector, k, dim, lists)

        tile_results = (
            _replicate_to_tiles(df, "query_block", block_counts)
            .cogroup(_replicate_to_tiles(candidate_df, "candidate_block", block_counts))
            .applyInArrow(search, "query_id long, id long, score long")
        )
        return top_k_per_group(tile_results, ["query_id"], [desc("score"), "id"], k)

    initial_top_k = find_top_k(
        query_df, lambda partial, _: _select_top_k_per_list(partial, k)
    )
    cutoffs = initial_top_k.filter(col("place") == k).select(
        col("query_id").alias("id"), col("score").alias("cutoff")
    )
    queries_with_cutoff = query_df.join(broadcast_if_small(cutoffs), "id", "left")
    return find_top_k(queries_with_cutoff, _select_by_upper_bound).select(
        "query_id",
        col("place").cast("int").alias("rank"),
        col("id").alias(id_col),
        "score",
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Drop nulls and deduplicate by id; return the vectors, their count and maximum dimension."""
    vectors = (
        df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast("array<long>").alias("vector"),
        )
        .filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    materialized_df, (count, dim) = materialize_with_metric(
        vectors,
        struct(F.count("*").alias("count"), F.max(size("vector")).alias("width")),
    )
    return materialized_df, count, dim or 0


def _replicate_to_tiles(df: DataFrame, block_col: str, block_counts: dict[str, int]):
    """Hash rows into ``block_col``, replicate across the other side's blocks and group by tile."""
    for col_name, count in block_counts.items():
        all_blocks = explode(sequence(lit(0).cast("long"), lit(count - 1)))
        hashed_block = pmod(xxhash64("id"), count)
        df = df.withColumn(
            col_name, hashed_block if col_name == block_col else all_blocks
        )
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *block_counts
    ).groupBy(*block_counts)


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    selector: _EntrySelector,
    k: int,
    dim: int,
    lists: int,
) -> pa.Table:
    """Compute full scores for the entries from ``selector`` and keep the top ``k`` per query."""
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    for query_batch, partial in _iter_partial_scores(queries, candidates, dim, lists):
        query_idx, candidate_idx = selector(partial, query_batch)
        scores = partial[:, query_idx, candidate_idx].sum(axis=0)
        entries = np.stack(
            [
                query_batch["id"].to_numpy()[query_idx],
                candidate_ids[candidate_idx],
                scores,
            ]
        )
        entries = entries[:, entries[0] != entries[1]]
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        starts, lengths = find_runs(entries[0])
        results.append(entries[:, concat_ranges(starts, np.minimum(lengths, k))])
    return pa.table(list(np.hstack(results).copy()), names=["query_id", "id", "score"])


def _iter_partial_scores(
    queries: pa.Table, candidates: pa.Table, dim: int, lists: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their partial scores, indexed by list, query and candidate."""
    if not len(queries) or not len(candidates):
        return
    left = _to_matrix(queries["vector"], dim)
    right = _to_matrix(candidates["vector"], dim)
    score_bound = np.abs(left.astype(float)).max(axis=0) @ np.abs(
        right.astype(float)
    ).max(axis=0)
    if score_bound >= SCORE_LIMIT:
        raise OverflowError("These vectors' inner products may not fit in 64 bits.")
    # Matrix multiplication is much faster in float64, which is exact for integers up to 2**53.
    exact_dtype = np.float64 if score_bound < 2**52 else np.int64
    left_slices = np.array_split(left.astype(exact_dtype), lists, axis=1)
    right_slices = np.array_split(right.astype(exact_dtype).T, lists)
    batch_size = max(SCORES_PER_BATCH // (lists * len(candidates)), 1)
    for start in range(0, len(queries), batch_size):
        partial = [
            a[start : start + batch_size] @ b for a, b in zip(left_slices, right_slices)
        ]
        yield queries.slice(start, batch_size), np.stack(partial).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _select_top_k_per_list(partial: np.ndarray, k: int) -> _Entries:
    """Select the top ``k`` entries of each list, plus one to allow for a self-match."""
    n_excluded = max(partial.shape[2] - (k + 1), 0)
    is_selected = np.zeros(partial.shape[1:], bool)
    for scores in partial:
        np.put_along_axis(
            is_selected,
            np.argpartition(scores, n_excluded)[:, n_excluded:],
            True,
            axis=1,
        )
    return np.nonzero(is_selected)


def _select_by_upper_bound(partial: np.ndarray, queries: pa.Table) -> _Entries:
    """Select entries that meet the threshold in any list and whose upper bound meets the cutoff."""
    cutoff = queries["cutoff"].fill_null(-SCORE_LIMIT).to_numpy()
    threshold = -(-cutoff // len(partial))
    query_idx, candidate_idx = np.nonzero((partial >= threshold[:, None]).any(axis=0))
    upper_bound = np.maximum(
        partial[:, query_idx, candidate_idx], threshold[query_idx] - 1
    ).sum(axis=0)
    meets_cutoff = upper_bound >= cutoff[query_idx]
    return query_idx[meets_cutoff], candidate_idx[meets_cutoff]
