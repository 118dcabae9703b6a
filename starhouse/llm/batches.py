"""Array helpers for processing Arrow batches of text within a task.

Batches are processed in chunks of bounded size. A text is never split: one that exceeds the limit
gets its own chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20
CHUNK_ROWS = 4096

# Odd multipliers for polynomial hashes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices that split the texts into chunks."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def chunked_udf(
    init_fn: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    max_rows: int = CHUNK_ROWS,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes its input in chunks sized by its first argument.

    ``init_fn`` is called once per task and returns the function mapping input arrays to results.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_fn()
        for batch in batches:
            # Workers are reused, and Arrow's pool retains memory freed by earlier batches and jobs.
            pa.default_memory_pool().release_unused()
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunks(arguments[0], max_rows=max_rows):
                yield process_chunk(*(argument[chunk] for argument in arguments))

    return arrow_udf(process_batches, return_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, treating null as empty."""
    values = texts.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace (space and bytes 9 to 13).

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans bytes ``offsets[t]:offsets[t + 1]``
    and words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(texts)
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (
                8 * np.maximum(8 - (ends - starts), 0)
            ).astype(np.uint64)

        lengths = self.ends - self.starts
        hashes = mix64(
            read_blocks(self.starts, self.ends)
            + lengths.view(np.uint64) * np.uint64(HASH_BASE)
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        block_idx = concat_ranges(np.ones_like(long_words), tail_counts)
        tail_blocks = read_blocks(
            self.starts[word_idx] + 8 * block_idx, self.ends[word_idx]
        )
        tail_blocks = mix64(
            tail_blocks + block_idx.astype(np.uint64) * np.uint64(SECOND_HASH_BASE)
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_blocks, lengths_to_offsets(tail_counts)[:-1])
        )
        return hashes


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = HASH_BASE,
) -> np.ndarray:
    """Compute Rabin-Karp hashes: ``sum(values[start + i] * base**i for i in range(width))``.

    Each window's hash comes from the difference of two prefix sums, so cost is independent of width.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * _powers(
        pow(base, -1, 2**64), len(prefix_sums)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)
