"""Tests for the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import jaccard as join
from starhouse.llm.batches import Words
from starhouse.llm.jaccard import drop_near_duplicates, find_near_duplicates
from starhouse.llm.shingles import (
    SimilarityConfig,
    find_core,
    exact_jaccard,
    prune_candidate_pairs,
    minhash_signatures,
)
from tests.helpers import collect_multiset, find_connected_components
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_texts,
    make_text_df,
    words,
)


def get_shingles(text, width=5):
    tokens = (text or "").encode().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def brute_force_clusters(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = find_connected_components(range(len(rows)), edges)
    degrees = Counter(itertools.chain(*edges))

    def get_min_doc_id(component):
        return min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )

    return Counter(
        (row[0], get_min_doc_id(components[i]), degrees[i])
        for i, row in enumerate(rows)
    )


def compute_signatures(word_lists):
    batch = Words.of(pa.array(map(" ".join, word_lists), pa.string()))
    return minhash_signatures(batch, batch.hashes(), SimilarityConfig())


def make_mixed_corpus():
    """Build near and exact duplicates, a transitive chain, a shared passage and borderline pairs."""
    original = words(150, "crowd")
    chain = words(300, "chain")
    passage = words(60, "passage")
    word_lists = [replace_random_words(original, n % 4, n) for n in range(120)]
    word_lists += [chain[start : start + 100] for start in range(0, 200, 8)]
    word_lists += [passage + words(3 + n, n) for n in range(40)]
    word_lists += [words(size, f"edge{n}") for n in range(10) for size in (83, 84, 104)]
    word_lists += [words(size, "short") for size in (1, 2, 2, 5, 6)]
    random.Random(0).shuffle(word_lists)
    return [
        (n, (" " if n % 2 else "\n\t").join(tokens))
        for n, tokens in enumerate(word_lists)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("texts_per_block", [512, 12])
def test_clusters_and_degrees_match_brute_force_for_any_block_size(
    spark, texts_per_block
):
    rows = make_mixed_corpus()
    result_df = find_near_duplicates(
        make_text_df(spark, rows), texts_per_block=texts_per_block
    )
    assert collect_multiset(result_df) == brute_force_clusters(rows)


@pytest.mark.usefixtures("as_if_large")
def test_preserves_edges_between_cores_and_to_non_core_texts(spark):
    neighbour = replace_random_words(words(150, "crowd"), 2, "neighbour")
    variants = [
        " ".join(replace_random_words(neighbour, n % 3, 1000 + n)) for n in range(90)
    ]
    rows = (
        make_mixed_corpus()
        + list(enumerate(variants + variants[:9], 1000))
        + [(None, variants[1])]
    )

    result_df = find_near_duplicates(
        make_text_df(spark, rows), texts_per_block=12, large_crowd_blocks=1
    )

    assert collect_multiset(result_df) == brute_force_clusters(rows)


def test_large_near_duplicate_cluster_skips_most_tiles(spark, monkeypatch):
    base_words = words(200, "crowd")
    original_survivors = join._survivors
    tile_counts = []

    def count_tiles(distinct_df, blocks_df, tiles_df, config):
        tile_counts.append(tiles_df.count())
        return original_survivors(distinct_df, blocks_df, tiles_df, config)

    monkeypatch.setattr(join, "_survivors", count_tiles)
    rows = [(n, " ".join(replace_random_words(base_words, 1, n))) for n in range(2000)]

    result_df = find_near_duplicates(
        make_text_df(spark, rows), texts_per_block=25, large_crowd_blocks=0
    )

    assert collect_multiset(result_df) == Counter((n, 0, 1999) for n in range(2000))
    # An all-pairs comparison of the 80 blocks would take 3,240 tiles.
    assert tile_counts[0] < 200


def test_core_texts_with_same_centre_are_similar_across_blocks():
    original = words(120, "centre")
    texts = [
        replace_random_words(original, n % 3, n)[n % 7 :] + words(n % 11, n)
        for n in range(200)
    ]
    texts = [" ".join(tokens) for tokens in texts + [original] * 200]

    (even_centre, even_mask), (odd_centre, odd_mask) = (
        find_core(pa.array(texts[i::2]), SimilarityConfig()) for i in (0, 1)
    )

    core_texts = {
        *itertools.compress(texts[::2], even_mask),
        *itertools.compress(texts[1::2], odd_mask),
    }
    assert even_centre == odd_centre and 30 < len(core_texts) < 150
    assert all(
        jaccard(a, b) >= 0.8
        for a, b in itertools.combinations(map(get_shingles, core_texts), 2)
    )


@pytest.mark.parametrize("rows", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert collect_multiset(
        find_near_duplicates(make_text_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    first, second = (" ".join(words(size, 0)) for size in (100, 101))
    rows = [
        (9, first),
        (4, second),
        (4, second),
        (None, first),
        (9, "other"),
        (1, None),
    ]
    docs_df = make_text_df(spark, rows)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(4, second), (9, "other"), (1, None)]
    )


@pytest.mark.parametrize(("shared", "share_surviving"), [(80, 1.0), (55, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, share_surviving
):
    signatures = compute_signatures(
        words(size + 4, n) for n in range(400) for size in (shared, 100)
    )
    left = np.arange(0, 800, 2)

    retained, _ = prune_candidate_pairs(
        signatures, left, left + 1, SimilarityConfig().least_matches()
    )

    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(shared / 100, abs=0.01)
        and match_rates.std() < 0.036
    )
    assert len(retained) == share_surviving * len(left)


def test_min_matches_follow_from_posterior():
    rates = np.linspace(0, 1, 200_001)

    def compute_posterior(matches, num_compared):
        density = rates**matches * (1 - rates) ** (num_compared - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for num_compared, min_matches in SimilarityConfig().least_matches().items():
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < 1e-6
            <= compute_posterior(min_matches, num_compared)
        )


def test_exact_jaccard_matches_set_based_reference():
    rng = random.Random(1)
    texts = [
        " " + " ".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(30)
    ]
    left, right = np.triu_indices(len(texts), 1)

    similarities = exact_jaccard(pa.array(texts), left, right, 3)

    shingle_sets = [get_shingles(text, 3) for text in texts]
    assert similarities.tolist() == [
        jaccard(shingle_sets[a], shingle_sets[b]) for a, b in zip(left, right)
    ]
