"""Document-level statistics for separating prose from junk in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import GOLDEN_GAMMA, list_sums, find_run_starts, mix64
from skyledger.llm.words import TokenizedTexts, split_words

# Each class defines a statistic based on the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'-",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+@^`",
    "controls": bytes([*range(9), *range(14, 32), 127]),
}

# Each pattern defines a statistic: the fraction of a text's words that match it.
_WORD_CLASS_PATTERNS = {
    "odd_words": r"[^\pL\pM\pN'’-]{2}|^[^\pL\pM\pN]$",
    "letterless_words": r"^\PL+$",
    "short_words": r"^\pL{1,3}$",
    "long_words": r"^.{20}",
}

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    *_WORD_CLASS_PATTERNS,
    "length",
    "word_variety",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, with values between 0 and 1 in ``STATISTIC_NAMES`` order."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    matches = [
        pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_CLASS_PATTERNS.values()
    ]
    inverse_lengths = 1 / np.maximum(lengths, 1)
    distinct_counts, max_frequencies, consecutive_repeats, trigram_repeats = (
        _count_repetitions(words)
    )
    return np.column_stack(
        [
            np.sqrt(_byte_class_fractions(texts)),
            *[
                list_sums(match[words.indices], words.offsets) * inverse_lengths
                for match in matches
            ],
            np.log1p(lengths) / (np.log1p(lengths) + 5),
            np.log(distinct_counts + 2) / np.log(lengths + 2),
            np.maximum(max_frequencies - 1, 0) * inverse_lengths,
            consecutive_repeats * inverse_lengths,
            trigram_repeats * inverse_lengths,
        ]
    )


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), 256))
    for row, text in enumerate(texts):
        counts[row] = np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=256
        )
    return counts @ _BYTE_CLASS_MATRIX / np.maximum(counts.sum(1, keepdims=True), 1)


def _count_repetitions(words: TokenizedTexts) -> tuple[np.ndarray, ...]:
    """Count distinct words, top word frequency, consecutive repeats and trigram repeats per text."""
    num_texts = len(words.offsets) - 1
    text_indices = np.repeat(np.arange(num_texts), np.diff(words.offsets))

    text_word_keys = np.sort(text_indices << 32 | words.indices)
    starts = find_run_starts(text_word_keys)
    distinct_counts = np.bincount(text_indices[starts], minlength=num_texts)
    max_frequencies = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_frequencies,
        text_indices[starts],
        np.diff(starts, append=len(text_word_keys)),
    )

    repeats_previous = (text_indices[1:] == text_indices[:-1]) & (
        words.indices[1:] == words.indices[:-1]
    )
    consecutive_repeats = np.bincount(
        text_indices[1:][repeats_previous], minlength=num_texts
    )

    # Store the text index in the upper 24 bits of each trigram hash.
    hashes = words.hashes()
    is_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = mix64(
        (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    )
    trigrams = np.sort(
        text_indices[2:][is_same_text] << 40
        | (trigrams[is_same_text] >> 24).astype(np.int64)
    )
    trigram_repeats = np.bincount(
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40, minlength=num_texts
    )
    return distinct_counts, max_frequencies, consecutive_repeats, trigram_repeats
