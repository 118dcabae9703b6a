"""Tests for byte-level BPE, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import col

from starhouse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from starhouse.llm.queries import RANK_FILE, read_table, token_round_trip
from starhouse.llm.token_ids import (
    ID_DTYPE,
    WordCache,
    ids_as_array,
    resolve_tokenizer_path,
)
from tests.helpers import get_executed_plan, make_df, collect_tuples
from tests.llm.corpus import make_edge_case_texts, make_text_df

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "I'll say it's <|endoftext|> or <unk> or <s>, they'RE 12345",
    "  lead\n\n\ttrail   \r\n \x1c\x1f\x85\xa0 　 x ",
    "▁Ġ Āǿ ﬁ e\N{COMBINING ACUTE ACCENT} 東京都 مرحبا \N{SCHOOL}‍﻿� ²½Ⅷ",
    "a" * 20_001 + "!" * 999,
]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(name):
    pairs = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def assert_matches_tiktoken(spark, ranks, rows):
    tokenizer = ByteBpe(ranks)
    reference = make_tiktoken_encoding(ranks)
    ids = tokenizer.encode(col("text"))

    actual = collect_tuples(
        make_text_df(spark, rows).select(
            "text", ids_as_array(ids), tokenizer.decode(ids)
        )
    )

    assert len(actual) == len(rows)
    for text, actual_ids, decoded in actual:
        assert actual_ids == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(map(chr, rng.choices(range(limit), k=400)))
        for limit in [128, 1300] * 20
    ]
    assert_matches_tiktoken(
        spark,
        load_ranks(name),
        make_edge_case_texts() + list(enumerate(EDGE_CASE_TEXTS + random_texts)),
    )


def test_splitting_matches_tiktoken_across_unicode_versions(spark):
    code_points = [
        *range(0x800, 0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 41),
    ]
    # The apostrophe is grouped with the "s" only after a letter or digit.
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[i::20])
        for i in range(20)
    ]
    assert_matches_tiktoken(
        spark, {**SINGLE_BYTE_RANKS, b"'s": 256}, list(enumerate(texts))
    )


def test_handles_rank_gaps_ties_and_unreachable_tokens(spark):
    ranks = {
        **SINGLE_BYTE_RANKS,
        b"aa": 900,
        b"bc": 300,
        b"ab": 400,
        b"xyz": 500,
        b"": 901,
    }
    assert_matches_tiktoken(
        spark, ranks, list(enumerate(["aaa", "aaaaa", "abc", "aab", "xyz", "xyzz"]))
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_tiktoken(spark, SINGLE_BYTE_RANKS, [])


def test_decode_handles_null_and_unknown_ids(spark):
    rows = [
        (None,),
        *((np.array(ids, ID_DTYPE).tobytes(),) for ids in ([195], [65, 70_000])),
    ]
    decoded_df = make_df(spark, rows, "ids binary").select(
        ByteBpe(SINGLE_BYTE_RANKS).decode(col("ids"))
    )
    assert collect_tuples(decoded_df) == [(b"",), (b"\xc3",), (None,)]


def test_model_scores_pieces_by_negative_rank():
    tokenizer = ByteBpe({**SINGLE_BYTE_RANKS, b"ab": 700})
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
    assert [model.get_score(piece_id) for piece_id in (1, 255, 256)] == [-1, -255, -700]


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**SINGLE_BYTE_RANKS, b"ab": 5}])
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        ByteBpe(ranks)


@pytest.mark.usefixtures("spark")
def test_cache_eviction_does_not_change_results():
    cache, cache_misses = WordCache(max_bytes=600), []

    def encode_words(uncached_words):
        cache_misses.extend(uncached_words)
        return [word.upper() for word in uncached_words]

    for words in [[b"a", b"b"], [b"b", b"a"], [bytes([n]) for n in range(97, 120)]] * 2:
        (encoded,) = cache.encode(pa.array([words]), encode_words).to_pylist()
        assert encoded == b"".join(words).upper()
    assert cache_misses.count(b"a") == 1 and len(cache_misses) > 23


def test_job_digests_match_tiktoken_and_text_is_encoded_once(spark, sample_dir):
    reference = make_tiktoken_encoding(load_ranks(RANK_FILE))
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, sample_dir).select("doc_id", "text")
    ):
        ids = np.array(reference.encode_ordinary(text or ""), ID_DTYPE)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))

    result_df = token_round_trip(spark, sample_dir)

    assert sorted(collect_tuples(result_df)) == sorted(expected)
    assert get_executed_plan(result_df).count("(text#") == 1
