"""N-gram extraction and shard routing.

N-grams are stored in arrays with one row per word position and one column per n-gram. The most
frequent words are dictionary-encoded as short codes, which makes them cheap to shuffle, store and
look up. Every other word is identified by its 64-bit hash.
"""

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    mix64,
)
from skyledger.llm.words import split_words

# The end-of-text token. It also serves as the context of the first word.
BOUNDARY_TOKEN = np.uint64(1)

# Exclusive upper bound on word codes, which start after the boundary token.
CODE_LIMIT = 1 << 16
MAX_COMMON_WORDS = CODE_LIMIT - 2

# The hash of the empty prefix.
EMPTY_PREFIX = 0


def encode_words(hashes: np.ndarray, common_words: np.ndarray) -> np.ndarray:
    """Replace hashes in ``common_words`` (ordered most frequent first) with their short codes."""
    sort_idx = np.argsort(common_words)
    positions = find_sorted_indices(common_words[sort_idx], hashes)
    ids = hashes.copy()
    ids[positions >= 0] = sort_idx[positions[positions >= 0]] + int(BOUNDARY_TOKEN) + 1
    return ids


def extract_ngrams(
    texts: pa.Array, order: int, common_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per token, and the offsets of each text's n-grams.

    A text's first n-gram starts with the boundary token, and each later one with the next word.
    Trailing n-grams are padded with boundary tokens. The second words of a text's n-grams are
    therefore its tokens.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(lengths + order)
    padded = np.full(padded_offsets[-1], BOUNDARY_TOKEN)
    ids = encode_words(words.distinct_hashes(), common_words)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = ids[words.indices]
    ngram_starts = concat_ranges(padded_offsets[:-1], lengths + 1)
    return np.stack(
        [padded[i:][ngram_starts] for i in range(order)]
    ), lengths_to_offsets(lengths + 1)


def argsort_by_prefix(ngrams: np.ndarray) -> np.ndarray:
    """Return indices that approximately sort the n-grams, grouping almost all equal prefixes."""
    bits = 64 // len(ngrams)
    key = np.zeros(ngrams.shape[1], np.uint64)
    for words in ngrams:
        key = key << bits | words & (1 << bits) - 1
    return np.argsort(key)


def packed_ngram_columns(order: int) -> dict[str, type]:
    """Return the column names and dtypes for the output of :func:`split_low_high_bits`."""
    return {
        f"{part}{position}": dtype
        for part, dtype in (("low", np.uint16), ("high", np.uint64))
        for position in range(order)
    }


def split_low_high_bits(ngrams: np.ndarray) -> list[np.ndarray]:
    """Split words into the low 16 bits and the high bits, which are 0 for codes and compress well."""
    return [*ngrams.astype(np.uint16), *ngrams >> 16]


def merge_low_high_bits(parts: list[np.ndarray]) -> np.ndarray:
    order = len(parts) // 2
    return np.stack(parts[order:]) << 16 | np.stack(parts[:order])


def extend_prefix_hashes(prefixes: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Return the hash of each prefix extended by one word."""
    return mix64(prefixes * GOLDEN_GAMMA + words)


def route_to_shards(
    ngrams: np.ndarray, hot_prefixes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's shard and its proper prefixes' indices in ``hot_prefixes`` (-1 if cold).

    The shard key is the hash of the shortest prefix that is not hot. A cold context is thus
    colocated with all its successors, while those of a hot context are spread across all shards.
    """
    prefixes = extend_prefix_hashes(EMPTY_PREFIX, ngrams[0])
    hot_indices = np.full((len(ngrams) - 1, ngrams.shape[1]), -1, np.int32)
    active = np.arange(ngrams.shape[1])
    for depth, words in enumerate(ngrams[1:]):
        hot_indices[depth, active] = matches = find_sorted_indices(
            hot_prefixes, prefixes[active]
        )
        active = active[matches >= 0]
        prefixes[active] = extend_prefix_hashes(prefixes[active], words[active])
    return (prefixes % num_shards).astype(np.min_scalar_type(num_shards)), hot_indices
