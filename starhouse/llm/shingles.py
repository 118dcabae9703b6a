"""MinHash signatures, Bayesian pruning and exact Jaccard similarity for word shingles (n-grams)."""

from __future__ import annotations

import hashlib
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    rolling_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``threshold``. A signature has ``hashes`` one-byte MinHash values. Texts that share a
    band of ``band_size`` values form a candidate pair. Their values are compared ``step`` at a time,
    and the pair is pruned once its probability of reaching the threshold is below ``tolerance``.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold, and less than
    1 in 100 million at 0.85. Lower ``band_size`` when lowering the threshold.
    """

    words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    band_size: int = 6
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.tolerance < 1:
            raise ValueError("The threshold and the tolerance lie between 0 and 1.")
        if (
            min(self.words, self.band_size, self.step) < 1
            or self.hashes < self.band_size
        ):
            raise ValueError(
                "Sizes must be positive, and a signature at least one band long."
            )

    def least_matches(self) -> dict[int, int]:
        """Map each number of values compared to the minimum matches needed to avoid pruning.

        This is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Under a uniform prior, ``m``
        matches in ``n`` give a Beta(m + 1, n - m + 1) posterior for the match rate. Its mass above
        a given rate is the probability of at most ``m`` successes in ``n + 1`` trials at that rate.
        """
        # One-byte hashes of different shingles collide with probability 1/256.
        rate = self.threshold + (1 - self.threshold) / 256
        min_matches = {}
        for n in [*range(self.step, self.hashes, self.step), self.hashes]:
            pmf = (
                math.comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
                for m in range(n)
            )
            min_matches[n] = sum(
                cdf < self.tolerance for cdf in itertools.accumulate(pmf)
            )
        return min_matches


def shingle_counts(n_words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Count the shingles per text. A text shorter than a shingle has one, or none if it has no words."""
    return np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))


def shingle_hashes(
    words: Words, word_hashes: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit shingle hashes of all texts, and the count per text."""
    counts = shingle_counts(words.counts, shingle_size)
    widths = np.repeat(np.minimum(words.counts, shingle_size), counts)
    return (
        rolling_hashes(word_hashes, concat_ranges(words.bounds[:-1], counts), widths),
        counts,
    )


def minhash_signatures(
    words: Words, word_hashes: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Compute a row of one-byte MinHash values for each text from its word hashes."""
    shingles, counts = shingle_hashes(words, word_hashes, config.words)
    shingles = mix64(shingles).astype(np.uint32)

    # Multiplying by an odd number permutes the shingle hashes, which are already well mixed.
    multipliers = mix64(np.arange(1, config.hashes + 1, dtype=np.uint64)) | np.uint64(1)
    starts = lengths_to_offsets(counts[counts > 0])[:-1]
    permuted = np.empty_like(shingles)
    min_hashes = [
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
        for multiplier in multipliers.astype(np.uint32)
    ]
    signatures = np.zeros((len(counts), config.hashes), np.uint8)
    signatures[counts > 0] = mix64(
        np.array(min_hashes, np.uint64).T + multipliers
    ).astype(np.uint8)
    return signatures


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices whose signatures meet ``min_matches`` at every step."""
    matches, start = np.zeros(len(left), np.int64), 0
    for stop, required in min_matches.items():
        chunk = signatures[:, start:stop]
        matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        keep_mask = matches >= required
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = stop
    return left, right


def exact_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute the Jaccard similarity of text pairs from words, not hashes. ``left`` must be sorted.

    Each shingle set is first reduced to a delta: its symmetric difference with the shingles found
    in a majority of the texts. Two sets have the same symmetric difference as their deltas, and the
    deltas of near-duplicates are small.
    """
    text_idx, shingle_ids = _shingle_sets(texts, shingle_size)
    sizes = np.bincount(text_idx, minlength=len(texts))
    is_majority = 2 * np.bincount(shingle_ids) > len(texts)
    majority_ids = np.flatnonzero(is_majority)
    in_majority = is_majority[shingle_ids]
    is_missing = np.ones((len(texts), len(majority_ids)), bool)
    is_missing[
        text_idx[in_majority], np.searchsorted(majority_ids, shingle_ids[in_majority])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    text_idx = np.concatenate([text_idx[~in_majority], missing_rows])
    deltas = np.concatenate([shingle_ids[~in_majority], majority_ids[missing_cols]])[
        np.argsort(text_idx, kind="stable")
    ]
    counts = np.bincount(text_idx, minlength=len(texts))
    offsets = lengths_to_offsets(counts)

    n_shared = np.zeros(len(left), np.int64)
    in_left_delta = np.zeros(len(is_majority), bool)
    for start, length in zip(*find_runs(left)):
        left_delta = deltas[offsets[left[start]] : offsets[left[start] + 1]]
        right_idx = right[start : start + length]
        in_left_delta[left_delta] = True
        cum_hits = lengths_to_offsets(
            in_left_delta[deltas[concat_ranges(offsets[right_idx], counts[right_idx])]]
        )
        n_shared[start : start + length] = np.diff(
            cum_hits[lengths_to_offsets(counts[right_idx])]
        )
        in_left_delta[left_delta] = False
    n_differing = counts[left] + counts[right] - 2 * n_shared
    total = sizes[left] + sizes[right]
    return (total - n_differing) / (total + n_differing)


def find_core(texts: pa.Array, config: SimilarityConfig) -> tuple[int, np.ndarray]:
    """Return a digest of the centroid (the majority shingles) and a mask of the texts close to it.

    Two texts that lack ``r`` and ``s`` of a centroid's ``n`` shingles, and add ``a`` and ``b``, have
    a similarity of at least ``(n - r - s) / (n + a + b)``. A close text uses less than half of the
    slack that the threshold allows, so any two texts close to the same centroid are near-duplicates.
    """
    words = Words.of(texts)
    hashes, counts = shingle_hashes(words, words.hashes(), config.words)
    shingle_sets = [
        np.unique(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]
    shingles, doc_freq = np.unique(np.concatenate(shingle_sets), return_counts=True)
    centroid = shingles[2 * doc_freq > len(texts)]

    n_shared = np.array(
        [
            np.isin(shingle_set, centroid, assume_unique=True).sum()
            for shingle_set in shingle_sets
        ]
    )
    n_missing = len(centroid) - n_shared
    n_extra = np.fromiter(map(len, shingle_sets), np.int64) - n_shared
    slack = (1 - config.threshold) * len(centroid)
    digest = int.from_bytes(
        hashlib.sha256(centroid).digest()[:8], "little", signed=True
    )
    return digest, n_missing + config.threshold * n_extra < slack / 2


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs as two parallel arrays."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split.flatten(), "")
    word_ids = (
        split.flatten().filter(is_word).dictionary_encode().indices.to_numpy() + 1
    )
    n_words = np.bincount(
        split.value_parent_indices().filter(is_word), minlength=len(texts)
    )

    counts = shingle_counts(n_words, shingle_size)
    offsets = lengths_to_offsets(n_words)
    starts = concat_ranges(offsets[:-1], counts)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    shingle_ids = np.zeros(len(starts), np.int64)
    for step in range(shingle_size):
        positions = starts + step
        next_word_ids = np.where(
            positions < offsets[text_idx + 1], word_ids.take(positions, mode="clip"), 0
        )
        prefixes = pa.array(shingle_ids << 32 | next_word_ids).dictionary_encode()
        shingle_ids = prefixes.indices.to_numpy().astype(np.int64)
    pairs = np.sort(text_idx << 32 | shingle_ids)
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> 32, pairs & 0xFFFFFFFF
