"""Storage format for token ids, and a cache that avoids re-encoding repeated words.

A text's ids are stored as one binary value of little-endian unsigned 32-bit integers, a layout that
training code can memory-map directly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from starhouse.llm.batches import chunked_udf, flatten_bytes

ID_DTYPE = "<u4"
ID_BYTES = 4
CACHE_BYTES = 128 * 2**20
_ENTRY_OVERHEAD = 120


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def ids_as_array(ids: Column) -> Column:
    """Unpack binary ids into an integer array for Spark expressions. Null gives an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(values)
        list_offsets = pa.array(byte_offsets // ID_BYTES, pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, data.view(ID_DTYPE).astype(np.int64)
        )

    return chunked_udf(lambda: unpack, "array<long>")(ids)


def slice_ids(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    """Serialise each slice ``ids[start:stop]`` to the binary storage format."""
    data = ids.astype(ID_DTYPE).tobytes()
    return [
        data[a:b]
        for a, b in zip((starts * ID_BYTES).tolist(), (stops * ID_BYTES).tolist())
    ]


class WordCache:
    """Per-worker cache of token ids by word, limited to ``max_bytes``.

    It starts as an empty broadcast variable. Each worker populates its own copy, reuses it across
    tasks, and releases it with the job. Losing the cache only affects performance.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._shared = SparkSession.active().sparkContext.broadcast(
            SimpleNamespace(ids={}, size=0)
        )

    @property
    def known(self) -> Mapping[bytes, bytes]:
        return self._shared.value.ids

    def encode(
        self, texts: pa.ListArray, encode_words: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the ids of each text, given as a list of words. Only cache misses are encoded."""
        cache = self._shared.value
        words = texts.flatten().cast(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(cache.ids.get, distinct_words), object, len(distinct_words)
        )
        is_miss = np.equal(ids, None)
        uncached_words = distinct_words[is_miss].tolist()
        new_entries = dict(
            zip(uncached_words, encode_words(uncached_words), strict=True)
        )
        ids[is_miss] = np.fromiter(new_entries.values(), object, len(new_entries))

        cache.ids.update(new_entries)
        cache.size += _estimate_size_bytes(new_entries)
        while cache.size > self._max_bytes:
            # Evict the newest entries first, since frequent words tend to be cached early.
            cache.size -= _estimate_size_bytes(
                dict(cache.ids.popitem() for _ in range(len(cache.ids) // 4 + 1))
            )
        encoded_words = pa.array(ids, pa.binary()).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, encoded_words), b""
        )


def _estimate_size_bytes(entries: dict) -> int:
    payload = sum(map(len, entries)) + sum(map(len, entries.values()))
    return payload + _ENTRY_OVERHEAD * len(entries)
