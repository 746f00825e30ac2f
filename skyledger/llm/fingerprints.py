"""Document fingerprints for the Lempel-Ziv Jaccard distance (Raff and Nicholas, 2017).

A Lempel-Ziv compressor parses a text into phrases, each the shortest one not yet in its dictionary.
Texts that compress well together build nearly the same dictionary, so the Jaccard similarity of
their phrase sets is a proxy for compression distance. Bottom-k sketches estimate that similarity.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from skyledger.llm.arrays import lengths_to_offsets, find_run_starts, to_list_array
from skyledger.llm.tasks import ship_package_to_executors, iter_text_slices

# With this many hashes, the similarity estimate has a standard error of at most 0.044.
FINGERPRINT_SIZE = 128


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. Any incomplete final phrase is already in it."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = FINGERPRINT_SIZE,
) -> DataFrame:
    """Add fingerprints: the ``size`` smallest phrase hashes of each full text, in ascending order.

    ``columns`` maps output columns to text columns and defaults to ``{"fingerprint": "text"}``.
    A fingerprint depends only on its text, so identical texts and duplicate rows get the same one.
    Null or empty text yields an empty array. Empty input yields empty output. No shuffle is needed.
    """
    columns = columns or {"fingerprint": "text"}
    fields = [f"text{i}" for i in range(len(columns))]

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(*batch.flatten()):
                fingerprints = _compute_fingerprints(batch[row_slice].flatten(), size)
                yield pa.StructArray.from_arrays(fingerprints, fields)

    ship_package_to_executors(docs.sparkSession)
    udf = F.arrow_udf(
        fingerprint_batches, ", ".join(f"{field} array<int>" for field in fields)
    )
    result = udf(
        F.struct(*[docs[c].alias(f) for c, f in zip(columns.values(), fields)])
    )
    return docs.withColumns(
        {name: result[field] for name, field in zip(columns, fields)}
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given size.

    The smallest hashes of the union are a random sample of it, and each can be tested for
    membership in both fingerprints. Two empty texts have similarity 1. A null fingerprint yields
    null.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(F.array_intersect(left, right), sample)
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.size(intersection) / F.size(sample)
    )


def _compute_fingerprints(columns: list[pa.Array], size: int) -> list[pa.Array]:
    """Fingerprint several text columns, parsing each distinct text only once across all of them."""
    texts = (
        pa.concat_arrays(columns).fill_null("").cast(pa.binary()).dictionary_encode()
    )
    sketches = [
        _bottom_k_hashes(text.as_py().decode(errors="replace"), size)
        for text in texts.dictionary
    ]
    fingerprints = to_list_array(
        np.concatenate(sketches),
        lengths_to_offsets([len(hashes) for hashes in sketches]),
    )
    return [
        fingerprints.take(idx)
        for idx in np.split(texts.indices.to_numpy(), len(columns))
    ]


def _bottom_k_hashes(text: str, size: int) -> np.ndarray:
    phrases = extract_lz78_phrases(text)
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )
    hashes = np.sort(hashes.view(np.int32))
    return hashes[find_run_starts(hashes)[:size]]
