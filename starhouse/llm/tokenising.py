"""Encode whole documents as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import codecs
import json
import struct
import unicodedata
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from starhouse.llm.batches import chunked_udf
from starhouse.llm.token_ids import CACHE_BYTES, WordCache

# Pre-tokenizer pattern of the common tokenizers that lowercase text and use end-of-word markers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def encode_document(
    text: Column, tokenizer_path: str, eos_id: int, cache_bytes: int = CACHE_BYTES
) -> Column:
    """Encode a whole text, adding no special tokens except a final ``eos_id``. Null counts as empty.

    Supported tokenizers that discard whitespace encode each word independently, so each worker
    caches their ids by word, up to ``cache_bytes``. The tokenizer definition is shipped to the
    workers with the job.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    cache = WordCache(cache_bytes) if _supports_word_encoding(tokenizer) else None

    def make_encode_fn():
        encoder = _Encoder(Tokenizer.from_str(tokenizer_json))

        def encode(texts: pa.Array) -> pa.Array:
            if cache is None:
                return pa.array(
                    map(encoder.text_ids, texts.fill_null("").to_pylist()), pa.binary()
                )
            cached_ids = cache.known
            words = pc.ascii_split_whitespace(texts.fill_null(""))
            return cache.encode(
                words,
                lambda misses: [encoder.word_ids(word, cached_ids) for word in misses],
            )

        return encode

    return concat(
        chunked_udf(make_encode_fn, "binary")(text), lit(_serialise_ids([eos_id]))
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer preprocesses text exactly as ``_Encoder.word_ids`` does."""
    reference = Tokenizer(tokenizer.model)
    reference.normalizer = normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )
    reference.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    actual, expected = (json.loads(t.to_str()) for t in (tokenizer, reference))
    spans_words = any(
        len(token["content"].split()) != 1 for token in actual["added_tokens"]
    )
    return not spans_words and all(
        actual[key] == expected[key] for key in ("normalizer", "pre_tokenizer")
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._split = regex.compile(WORD_PATTERN).findall
        # Python's and the library's Unicode tables may differ beyond Cyrillic, and Python
        # special-cases a final sigma when lowercasing.
        added = (
            regex.escape(t.content)
            for t in tokenizer.get_added_tokens_decoder().values()
        )
        self._needs_library = regex.compile("|".join(["[^!-΢Τ-ԯ]", *added])).search
        # Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 up.
        placeholders = map(chr, range(0x100, 0x200))
        self._letters = "".join(
            char if char.isprintable() and char != " " else next(placeholders)
            for char in map(chr, range(0x100))
        )

    def text_ids(self, text: str) -> bytes:
        return _serialise_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def word_ids(self, word: bytes, cached_ids: Mapping[bytes, bytes]) -> bytes:
        """Encode one word, calling the tokenizer's model directly where possible.

        This skips offset tracking, where the library spends most of its time.
        """
        text = word.decode()
        lowercased = text.lower()
        if self._needs_library(text + lowercased) or not unicodedata.is_normalized(
            "NFC", text
        ):
            return self.text_ids(text)
        pre_tokens = map(str.encode, self._split(lowercased))
        return b"".join(
            [
                cached_ids.get(pre_token) or self._pre_token_ids(pre_token)
                for pre_token in pre_tokens
            ]
        )

    def _pre_token_ids(self, pre_token: bytes) -> bytes:
        byte_level_text = codecs.charmap_decode(pre_token, "strict", self._letters)[0]
        return _serialise_ids([token.id for token in self._merge(byte_level_text)])


def _serialise_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
