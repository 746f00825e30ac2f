"""Elias-Fano sequences: sorted integers that can be searched without decompression (Vigna, 2013).

The low bits of each value are bit-packed. The high bits are unary-coded: a zero starts each bucket
of equal high bits, followed by a one for each value in the bucket. All operations are vectorised.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets

# An unaligned 8-byte read yields at least this many bits from any bit offset.
_WINDOW_BITS = 56
_BITS_PER_HINT = 32
_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)
# Lookup table: entry 8 * byte + n is the position of the n-th set bit in that byte.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


class EliasFano(NamedTuple):
    """A non-decreasing sequence of uint64 values, stored in arrays that can be memory-mapped."""

    # The number of values, the number of low bits, and the number of buckets.
    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    # Rank index: for each word of ``highs``, the number of set bits in all preceding words.
    ones_before: np.ndarray
    # Select hints: the index of the word containing every 32nd one, and every 32nd zero.
    one_hints: np.ndarray
    zero_hints: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype(np.uint64)
        count = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _WINDOW_BITS)

        lows = np.zeros(count * width // 64 + 2, np.uint64)
        bit_offsets = np.arange(count) * width
        low_bits = values & (1 << width) - 1
        shifts = (bit_offsets & 63).view(np.uint64)
        np.add.at(lows, bit_offsets >> 6, low_bits << shifts)
        np.add.at(lows, (bit_offsets >> 6) + 1, low_bits >> 1 >> 63 - shifts)

        num_buckets = (max_value >> width) + 1
        unary = np.zeros((count + num_buckets + 1) // 64 * 64 + 128, bool)
        unary[(values >> width).view(np.int64) + np.arange(1, count + 1)] = True
        highs = np.packbits(unary, bitorder="little").view(np.uint64)
        ones = lengths_to_offsets(np.bitwise_count(highs))
        hints = [
            np.searchsorted(
                ranks[1:-1], np.arange(0, ranks[-1] + 64, _BITS_PER_HINT), "right"
            )
            for ranks in (ones, 64 * np.arange(len(ones)) - ones)
        ]
        index = [
            array.astype(np.min_scalar_type(array.max())) for array in (ones, *hints)
        ]
        return cls(np.array([count, width, num_buckets]), lows, highs, *index)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        buckets = self._select(indices, ones=True) - indices - 1
        return buckets.view(np.uint64) << int(self.shape[1]) | self._low_bits(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        _, width, num_buckets = self.shape.tolist()
        buckets = np.minimum(values >> width, num_buckets).view(np.int64)
        zero_positions = self._select(buckets, ones=False)
        windows = _read_bit_window(self.highs, zero_positions + 1)
        sizes = np.bitwise_count(windows & ~(windows + 1))
        start = zero_positions - buckets
        end = zero_positions - buckets + sizes
        overflow = np.flatnonzero(sizes >= _WINDOW_BITS)
        if len(overflow):
            end[overflow] = (
                self._select(buckets[overflow] + 1, ones=False) - buckets[overflow] - 1
            )
        query_lows = values & (1 << width) - 1

        # Binary search within each bucket. Largest buckets go first, so active searches are a prefix.
        order = np.argsort(-np.frexp(end - start)[1].astype(np.int8), kind="stable")
        low = start[order]
        remaining = (end - start)[order]
        targets = query_lows[order]
        while num_active := np.count_nonzero(remaining):
            half = remaining[:num_active] >> 1
            is_less = self._low_bits(low[:num_active] + half) < targets[:num_active]
            low[:num_active] += is_less * (remaining[:num_active] - half)
            remaining = half
        start[order] = low
        return start, (start < end) & (self._low_bits(start) == query_lows)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        return _read_bit_window(self.lows, indices * width) & (1 << width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in ``highs`` of the one (or zero) bit with each zero-based rank."""

        def rank_before(word_idx: np.ndarray) -> np.ndarray:
            return (
                self.ones_before[word_idx]
                if ones
                else 64 * word_idx - self.ones_before[word_idx]
            )

        hints = self.one_hints if ones else self.zero_hints
        hint_idx = ranks // _BITS_PER_HINT
        word_idx = hints[hint_idx].astype(np.int64)
        word_idx += rank_before(word_idx + 1) <= ranks
        unresolved = np.flatnonzero(rank_before(word_idx + 1) <= ranks)
        if len(unresolved):
            # Binary search for the unresolved ranks, bounded by the next hint.
            low = word_idx[unresolved]
            high = hints[hint_idx[unresolved] + 1]
            targets = ranks[unresolved]
            for bit in reversed(range(int((high - low).max()).bit_length())):
                probe = np.minimum(low + (1 << bit), high)
                low = np.where(rank_before(probe) <= targets, probe, low)
            word_idx[unresolved] = low
        words = self.highs[word_idx] if ones else ~self.highs[word_idx]
        ranks = (ranks - rank_before(word_idx)).view(np.uint64)
        # Each byte of ``byte_sums`` holds the word's popcount up to and including that byte.
        byte_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        shifts = (
            np.bitwise_count(
                (ranks * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_sums & _BYTE_HIGH_BITS
            )
            << 3
        )
        table_idx = (words >> shifts & 255) << 3 | ranks - (
            byte_sums << 8 >> shifts & 255
        )
        return 64 * word_idx + shifts + _SELECT_IN_BYTE[table_idx.view(np.int64)]


def _read_bit_window(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Read at least ``_WINDOW_BITS`` bits starting at each bit offset."""
    unaligned_words = np.ndarray(words.nbytes - 7, np.uint64, words, strides=1)
    return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
