"""Tests for tokenisation against the tokenizers library, and packing against naive best-fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starhouse.llm.packing import OpenWindows, assemble_sequences, pack_documents
from starhouse.llm.queries import PACKING_VOCABULARY, packing_plan, read_table
from starhouse.llm.token_ids import ID_DTYPE, ids_as_array, resolve_tokenizer_path
from starhouse.llm.tokenising import encode_document
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.corpus import (
    make_edge_case_texts,
    make_text_df,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's <|endoftext|> x<|startoftext|>y",
    "ΟΔΟΣ İ e \N{COMBINING ACUTE ACCENT} \xa0 2024!!",
]
EDGE_CASE_TEXTS += [
    "<|ENDOFTEXT|> 'S'sx ''ll",
    " ".join(f"A{c} {c}.{c}1" for c in map(chr, range(0x600))),
]


def make_tokenised_df(spark, doc_lengths):
    rows = [
        (doc_id, np.arange(size, dtype=ID_DTYPE).tobytes())
        for doc_id, size in doc_lengths
    ]
    return with_conflicting_columns(
        make_df(spark, [*rows, (0, None)], "doc_id long, ids binary")
    )


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    rows = [row for row in make_edge_case_texts() if row[0] != 6] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    ids = ids_as_array(encode_document(col("text"), resolve_tokenizer_path(name), 2))

    for text, actual_ids in collect_tuples(
        make_text_df(spark, rows).select("text", ids)
    ):
        assert actual_ids == [
            *reference.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_place_selects_best_fit_window(capacity):
    windows, free_space = OpenWindows(capacity), []
    for length in random.Random(capacity).choices(range(1, capacity + 1), k=500):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )

        window_index, offset = windows.place(length)

        free_space += [capacity] * (window_index == len(free_space))
        assert free_space[window_index] == best_fit == capacity - offset
        free_space[window_index] -= length


@pytest.mark.usefixtures("as_if_large")
def test_packs_each_token_once_and_splits_only_oversized_documents(spark):
    rng = random.Random(0)
    doc_lengths = [(n, int(rng.lognormvariate(2.5, 1))) for n in range(1500)]
    doc_lengths += [(None, 5), (1, 64), (1, 64), (2, 128), (3, 6401), (4, 0)]
    docs_df = make_tokenised_df(spark, doc_lengths)

    packed_df = pack_documents(docs_df, 64, documents_per_shard=500)

    chunks = packed_df.collect()
    assert Counter(
        (c.doc_id, c.doc_tokens, c.start, c.length, c.ids) for c in chunks
    ) == Counter(
        (
            doc_id,
            size,
            start,
            min(size - start, 64),
            bytes(np.arange(size, dtype=ID_DTYPE)[start : start + 64]),
        )
        for doc_id, size in doc_lengths
        for start in range(0, size, 64)
    )
    packed_lengths = sequence_lengths(chunks)
    assert max(packed_lengths) == 64 and np.mean(packed_lengths) > 0.99 * 64
    assert collect_multiset(
        pack_documents(docs_df.repartition(7), 64, documents_per_shard=500)
    ) == collect_multiset(packed_df)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    sequences_df = assemble_sequences(
        pack_documents(make_tokenised_df(spark, [(1, 4), (2, 5), (3, 2)]), 8), 9, 8
    )
    assert sorted(
        collect_tuples(sequences_df.select(ids_as_array(col("ids")), "lengths"))
    ) == [
        ([0, 1, 2, 3], [4]),
        ([0, 1, 2, 3, 4, 0, 1, 9], [5, 2]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_tokenised_df(spark, []).limit(0)).collect() == []


def test_job_packs_same_ids_as_tokenizers_library(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, sample_dir).select("doc_id", "text")
    ):
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], ID_DTYPE
        )
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))

    chunks = packing_plan(spark, sample_dir).collect()

    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    packed_lengths = sequence_lengths(chunks)
    assert (
        max(packed_lengths) <= 4096
        and len(packed_lengths) <= sum(packed_lengths) / 4096 + 2
    )
