"""Shingle sets and size-based bounds on their Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64
from skyledger.llm.words import split_words

# Maximum set size of each band. A pair of sets is compared in the band of the smaller one.
BAND_UPPER_BOUNDS = np.ceil(1.5 ** np.arange(56)).astype(np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``) and minimum Jaccard similarity (``threshold``) for a match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size required for sets of these sizes to match."""
        numerator, denominator = self._ratio
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets of at most these sizes."""
        numerator, denominator = self._ratio
        return (
            (denominator - numerator) * (size + other_size) // (denominator + numerator)
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return size * denominator // numerator


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` is the sorted array ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def one(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
            sizes,
        )


def get_size_band(size: np.ndarray) -> np.ndarray:
    return np.searchsorted(BAND_UPPER_BOUNDS, size)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the 64-bit hashes of each text's distinct shingles.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[position : position + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    offsets = lengths_to_offsets(is_first_occurrence)[offsets]
    return ShingleSets(hashes[is_first_occurrence[:-1]], offsets, np.diff(offsets))
