"""A counting quotient filter (Pandey et al., 2017) that is built, read and merged in bulk."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starhouse.llm.batches import lengths_to_offsets, concat_ranges, find_runs

MAX_LOAD_FACTOR = 0.9
_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """An exact multiset of fingerprints that uses little more space than their low bits.

    A fingerprint's high bits (the quotient) select its home slot; only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at the home slot or the next
    free slot after it. ``occupied`` flags the quotients that have a run and ``run_ends`` flags the
    last slot of each run, so the n-th set bit in both refers to the same run. A count above one is
    encoded as digits following its remainder, in slots flagged by ``counters``.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter from a non-empty array of distinct, sorted fingerprints below ``2**bits``."""
        target_slots = int(
            (len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD_FACTOR
        )
        quotient_bits = min(target_slots.bit_length(), bits - 1)
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1

        n_digits = -(-np.frexp(counts - 1)[1].astype(np.int64) // remainder_bits)
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        entry_starts = packed_offsets + np.maximum.accumulate(
            quotients - packed_offsets
        )
        n_slots = max(1 << quotient_bits, entry_starts[-1] + n_digits[-1] + 1)

        slots = np.zeros(n_slots, np.int64)
        occupied, run_ends, counters = np.zeros((3, n_slots), bool)
        slots[entry_starts] = fingerprints & mask
        digit_slots = concat_ranges(entry_starts + 1, n_digits)
        digit_positions = concat_ranges(np.zeros_like(n_digits), n_digits)
        slots[digit_slots] = (
            np.repeat(counts - 1, n_digits) >> (digit_positions * remainder_bits)
        ) & mask
        counters[digit_slots] = True
        occupied[quotients] = True
        run_starts, run_lengths = find_runs(quotients)
        run_ends[(entry_starts + n_digits)[run_starts + run_lengths - 1]] = True
        return cls(quotient_bits, remainder_bits, occupied, run_ends, counters, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        quotients = np.flatnonzero(self.occupied)
        run_stops = np.flatnonzero(self.run_ends) + 1
        run_starts = np.maximum(quotients, np.concatenate([[0], run_stops[:-1]]))
        used_slots = concat_ranges(run_starts, run_stops - run_starts)
        values = self.slots[used_slots]
        is_digit = self.counters[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        home_slots = np.repeat(quotients, run_stops - run_starts)[entry_starts]
        digit_positions = concat_ranges(
            np.full_like(entry_starts, -1),
            np.diff(entry_starts, append=len(used_slots)),
        )
        count_terms = np.where(
            is_digit,
            values << (np.maximum(digit_positions, 0) * self.remainder_bits),
            1,
        )
        return (home_slots << self.remainder_bits) | values[
            entry_starts
        ], np.add.reduceat(count_terms, entry_starts)

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size that share a fingerprint width, summing their counts.

        Entries are merged in sorted order. A larger filter moves bits from the remainder to the
        quotient, so resizing is lossless.
        """
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        starts, _ = find_runs(fingerprints)
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(fingerprints[starts], np.add.reduceat(counts, starts), bits)

    def to_bytes(self) -> bytes:
        """Serialise each slot's three metadata bits and remainder as packed bit planes."""
        planes = [self.occupied, self.run_ends, self.counters]
        planes += [self.slots & (1 << bit) != 0 for bit in range(self.remainder_bits)]
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        return header + np.packbits(planes).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, remainder_bits, n_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        packed = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        planes = np.unpackbits(packed, count=(3 + remainder_bits) * n_slots).reshape(
            -1, n_slots
        )
        slots = sum(
            plane.astype(np.int64) << bit for bit, plane in enumerate(planes[3:])
        )
        return cls(quotient_bits, remainder_bits, *planes[:3].astype(bool), slots)
