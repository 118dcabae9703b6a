"""Tests for quotient filters and exact deduplication against plain-Python references."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from starhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starhouse.llm.quotient_filter import QuotientFilter
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.corpus import make_edge_case_texts, make_text_df


def brute_force_dedup(rows):
    groups, results = defaultdict(list), []
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((sort_key, doc_id))
    for content, members in groups.items():
        ids = [doc_id for _, doc_id in sorted(members)]
        digest = hashlib.sha256(content.encode()).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    return Counter(results)


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 3, 8, 20, 60]))
def test_filters_of_any_size_merge_losslessly(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40), min_size=1
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    serialised = [
        QuotientFilter.of(*np.array(sorted(p.items())).T, bits).to_bytes()
        for p in partial_counts
    ]

    merged = QuotientFilter.merge(
        [QuotientFilter.from_bytes(blob) for blob in serialised]
    )

    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_serialised_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 2**26, 55_000))
    serialised = QuotientFilter.of(
        fingerprints, np.ones_like(fingerprints), 26
    ).to_bytes()
    assert 8 * len(serialised) / len(fingerprints) < 16


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "spare_bits", [10, -6], ids=["usual", "every fingerprint collides"]
)
def test_duplicate_groups_match_brute_force_on_skewed_data(spark, spare_bits):
    rows = [
        (n, "text" + " " * (n % 5) + str(n % 700 if n % 3 else "hot"))
        for n in range(1500)
    ]

    result_df = find_exact_duplicates(
        make_text_df(spark, rows), spare_bits=spare_bits, fingerprints_per_filter=300
    )

    assert collect_multiset(result_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("rows", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert collect_multiset(
        find_exact_duplicates(make_text_df(spark, rows))
    ) == brute_force_dedup(rows)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = make_text_df(
        spark, [(1, "a b"), (2, "A  B"), (2, "A  B"), (2, "c"), (None, "d"), (3, "A B")]
    )

    deduplicated_df = drop_exact_duplicates(docs_df, normalise=lower)

    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a b"), (2, "A  B"), (2, "c"), (None, "d")]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected
    )
    assert set(collect_tuples(deduplicated_df.select("key", "_key", "place"))) == {
        ("clash",) * 3
    }
