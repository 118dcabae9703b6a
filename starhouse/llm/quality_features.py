"""Feature extraction for the quality classifier: hashed words, text structure and metadata."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starhouse.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    rolling_hashes,
)

_WORD_BITS = 16
_METADATA_SLOTS = 2**10
_STRUCTURE_SLOTS = 2**9
SLOTS = 2**_WORD_BITS + _METADATA_SLOTS + _STRUCTURE_SLOTS
_BINS = 12

# ASCII byte classes. The fraction of a text's bytes in each class is a feature.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)


@dataclass(frozen=True)
class SparseFeatures:
    """CSR feature matrix with row offsets ``bounds``, column indices ``slots`` and no empty rows."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
        """Extract features from full texts. Each must have the same number of metadata hashes."""
        words = Words.of(texts)
        hashes = words.hashes()
        n_words = np.maximum(words.counts, 1)
        row_indices, word_slots, counts = _count_hashes(
            hashes, words.counts, _WORD_BITS
        )

        # Encode each statistic as both a numeric value and a bin to capture non-linear effects.
        stats = _structure_features(words, hashes)
        stat_slots = (
            2**_WORD_BITS + _METADATA_SLOTS + (_BINS + 1) * np.arange(stats.shape[1])
        )
        bin_slots = (
            stat_slots + 1 + np.minimum(stats * _BINS, _BINS - 1).astype(np.int64)
        )
        metadata_buckets = (
            metadata.flatten().to_numpy().reshape(len(texts), -1) % _METADATA_SLOTS
        )
        bias_slots = np.full((len(texts), 1), SLOTS - 1)
        indicator_slots = np.hstack(
            [bin_slots, 2**_WORD_BITS + metadata_buckets, bias_slots]
        )
        fixed_slots = np.hstack(
            [np.broadcast_to(stat_slots, stats.shape), indicator_slots]
        )
        fixed_values = np.hstack([2 * stats - 1, np.full(indicator_slots.shape, 0.3)])

        n_distinct = np.bincount(row_indices, minlength=len(texts))
        n_fixed = fixed_slots.shape[1]
        insert_at = np.repeat(lengths_to_offsets(n_distinct)[:-1], n_fixed)
        return cls(
            lengths_to_offsets(n_distinct + n_fixed),
            np.insert(word_slots, insert_at, fixed_slots.ravel()),
            np.insert(
                np.sqrt(counts / n_words[row_indices]), insert_at, fixed_values.ravel()
            ).astype(np.float32),
        )

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseFeatures(
            lengths_to_offsets(lengths),
            self.slots[entry_indices],
            self.values[entry_indices],
        )

    def sum_rows(self, entries: np.ndarray) -> np.ndarray:
        """Sum each row's entries along the last axis."""
        return np.add.reduceat(entries, self.bounds[:-1], axis=-1)


def _count_hashes(
    hashes: np.ndarray, row_lengths: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Bucket each row's hashes by their leading ``bits``; return row indices, buckets and counts."""
    row_indices = np.repeat(np.arange(len(row_lengths)), row_lengths)
    keys = np.sort(row_indices << bits | (hashes >> (64 - bits)).astype(np.int64))
    starts, counts = find_runs(keys)
    return keys[starts] >> bits, keys[starts] & ((1 << bits) - 1), counts


def _structure_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute structural statistics scaled to [0, 1], with one row per text."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    word_lengths = words.ends - words.starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / n_words

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngram_counts = np.maximum(words.counts - n + 1, 0)
        ngram_hashes = mix64(
            rolling_hashes(hashes, concat_ranges(words.bounds[:-1], ngram_counts), n)
        )
        n_distinct = np.bincount(
            _count_hashes(ngram_hashes, ngram_counts, 40)[0], minlength=n_texts
        )
        return (ngram_counts - n_distinct) / np.maximum(ngram_counts, 1)

    repeats_previous_word = (hashes == np.roll(hashes, 1)) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    return np.column_stack(
        [
            np.sqrt(_byte_class_fractions(words)),
            np.minimum(np.log2(words.counts + 1) / 16, 1),
            mean_over_words(np.minimum(word_lengths, 16)) / 16,
            mean_over_words(word_lengths == 1),
            mean_over_words(word_lengths <= 3),
            np.sqrt(mean_over_words(repeats_previous_word)),
            duplicate_ngram_fraction(1),
            duplicate_ngram_fraction(3),
        ]
    )


def _byte_class_fractions(words: Words) -> np.ndarray:
    byte_to_class = bytearray(256)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        for byte in members:
            byte_to_class[byte] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(byte_to_class), np.uint8)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), words.offsets))
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]
    return np.transpose(counts / np.maximum(np.diff(words.offsets), 1))
