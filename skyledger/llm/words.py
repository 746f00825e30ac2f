"""Vectorized tokenization of text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from skyledger.llm.arrays import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text ``i`` are ``distinct[indices[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash for each distinct token."""
        token_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every token, in input order."""
        return self.distinct_hashes()[self.indices]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts yield no tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, indices[is_word], offsets)
