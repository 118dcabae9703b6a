"""Byte-level BPE using a SentencePiece model built directly from the token ranks.

Each byte is mapped to one letter, so each token becomes a piece made of those letters.
SentencePiece merges the highest-scoring adjacent pair, leftmost first. With the negated rank as the
score and normalisation disabled, this exactly matches the merge order of a rank-based encoder.
"""

from __future__ import annotations

import base64
import codecs
import functools
import itertools
import struct
import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column

from starhouse.llm.batches import chunked_udf, flatten_bytes, lengths_to_offsets
from starhouse.llm.token_ids import ID_BYTES, ID_DTYPE, WordCache, slice_ids

# The pre-tokenization pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The 256 Latin letters starting at U+0100, none of which has special meaning in SentencePiece.
_LETTERS = "".join(map(chr, range(0x100, 0x200)))
# Kept small because a task that encodes and decodes uses two workers; each eventually fills a cache.
_CACHE_BYTES = 40 * 2**20


class ByteBpe:
    """Column functions that encode text to token ids and decode them, without special tokens.

    They run row by row without a shuffle, so duplicate rows, ids and other columns have no effect.
    The vocabulary is serialised with the job, so executors don't need its file. If ``regex`` has a
    newer Unicode version than tiktoken, letters and digits are classified by tiktoken's version.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= r < 2**24 for r in ranks.values()
        ):
            raise ValueError(
                "Ranks must be distinct and lie below 2**24, where scores are exact."
            )
        self._ranks = {_letters(token): rank for token, rank in ranks.items() if token}
        self._pattern = pattern
        self.model = _serialise_model_proto(self._ranks)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a vocabulary file with a base64-encoded token and its rank on each line."""
        with open(path, "rb") as rank_file:
            pairs = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids, one pre-token at a time. Null is treated as empty."""
        model = self.model
        ranks = self._ranks
        pattern = self._pattern
        cache = WordCache(_CACHE_BYTES)
        unsupported_chars = _find_unsupported_chars()

        def init_encoder():
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            split = _make_splitter(pattern, unsupported_chars)
            piece_ids = {piece: index for index, piece in enumerate(ranks)}
            id_to_rank = np.fromiter(ranks.values(), np.int64)

            def encode_pre_tokens(pre_tokens: list[bytes]) -> list[bytes]:
                pieces = list(map(_letters, pre_tokens))
                merged = processor.encode(pieces, num_threads=1) if pieces else []
                # A pre-token in the vocabulary is a single token, even if no merges produce it.
                ids = [
                    [piece_ids[p]] if p in piece_ids else m
                    for p, m in zip(pieces, merged)
                ]
                offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                flat_ids = np.fromiter(itertools.chain.from_iterable(ids), np.int64)
                return slice_ids(id_to_rank[flat_ids], offsets[:-1], offsets[1:])

            def encode_texts(texts: pa.Array) -> pa.Array:
                matches = [split(value or "") for value in texts.to_pylist()]
                return cache.encode(
                    pa.array(matches, pa.list_(pa.string())), encode_pre_tokens
                )

            return encode_texts

        return chunked_udf(init_encoder, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null is treated as empty; an unknown id makes the result null.

        Cast the result to a string unless the ids may have been truncated mid-character.
        """
        ranks = self._ranks

        def init_decoder():
            unknown_id = max(ranks.values()) + 1
            letter_to_byte = codecs.charmap_build(_LETTERS)
            tokens = [None] * (unknown_id + 1)
            for piece, rank in ranks.items():
                tokens[rank] = codecs.charmap_encode(piece, "strict", letter_to_byte)[0]
            vocabulary = pa.array(tokens, pa.binary())

            def decode_ids(values: pa.Array) -> pa.Array:
                data, offsets = flatten_bytes(values)
                token_bytes = vocabulary.take(
                    np.minimum(data.view(ID_DTYPE), unknown_id)
                )
                token_offsets = pa.array(offsets // ID_BYTES, pa.int32())
                return pc.binary_join(
                    pa.ListArray.from_arrays(token_offsets, token_bytes), b""
                )

            return decode_ids

        return chunked_udf(init_decoder, "binary")(ids)


@functools.cache
def _find_unsupported_chars() -> str:
    """Return the letters and digits that ``regex`` matches but tiktoken's Unicode tables lack."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        regex.findall(f"{pattern}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars)
            - set(encoding.decode(encoding.encode_ordinary(regex_chars)))
        )
    )


def _make_splitter(pattern: str, unsupported_chars: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that treats ``unsupported_chars`` as unassigned code points."""
    compiled = regex.compile(pattern)
    unsupported_set = frozenset(unsupported_chars)
    to_noncharacter = dict.fromkeys(map(ord, unsupported_chars), sys.maxunicode)

    def split(text: str) -> list[str]:
        if text.isascii() or unsupported_set.isdisjoint(text):
            return compiled.findall(text)
        matches = compiled.finditer(text.translate(to_noncharacter))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _letters(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _LETTERS)[0]


def _serialise_model_proto(ranks: Mapping[str, int]) -> bytes:
    """Serialise the ranks as a ``ModelProto``, using SentencePiece's published field numbers."""
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    text, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_field(text, piece) + _encode_field(score, -float(rank))
        for piece, rank in ranks.items()
    ]
    # The format requires an unknown piece, even though every byte has its own piece.
    entries.append(_encode_field(text, "<unk>") + _encode_field(piece_type, unknown))
    disabled_flags = (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    identity_spec = _encode_field(name, "identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    return b"".join(
        [
            *(_encode_field(pieces, entry) for entry in entries),
            _encode_field(trainer_spec, _encode_field(model_type, bpe)),
            _encode_field(normalizer_spec, identity_spec),
        ]
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
