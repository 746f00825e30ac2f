"""Letter masking: substitute a placeholder for letters that cannot affect word boundaries.

Most pre-tokenizers split on character classes, so " House," and " Table," are split identically.
Both have the masked form (outline) " Qqqqq,". Masking leaves far fewer distinct pieces, so the slow
pre-tokenization step runs on the masked pieces and the letters are restored afterwards.

The placeholder is Q, which no accent composes with and no other character normalises to.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import from_binary_array, to_binary_array

# Bit masks for an ASCII letter's case and its position in the alphabet.
_CASE_BIT, _PLACE_BITS = 0x20, 0x1F
_PLACEHOLDER_BYTE = ord("q")
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_MARK_BYTE = 0xCC

_LETTER_AGNOSTIC_STEPS = ("NFC", "NFD", "Lowercase", "ByteLevel")
# Regex syntax in which letters are allowed: Unicode categories, whitespace and contractions.
_LETTER_AGNOSTIC_SYNTAX = re.compile(
    r"\\p\{(?:L[lu]?|M|N)\}|\\[sSrn]|(?:^|(?<=\|))'[a-z]{1,2}\|"
)


def supports_letter_masking(config: dict) -> bool:
    """Check whether the tokenizer is guaranteed to split masked and unmasked pieces identically."""
    if any("q" in token["content"].lower() for token in config["added_tokens"]):
        return False
    return all(
        _is_letter_agnostic(config[component])
        for component in ("normalizer", "pre_tokenizer")
    )


def mask_letters(
    pieces: pa.Array, added_tokens: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the masked pieces and the original letters that were replaced, in order.

    A letter is preserved if it may be part of a contraction or added token, or may carry an accent.
    """
    data, offsets = from_binary_array(pieces, np.uint8)
    has_added_token = np.zeros(len(pieces), bool)
    for token in added_tokens:
        has_added_token |= pc.match_substring(pieces, token).to_numpy(
            zero_copy_only=False
        )
    is_preserved = np.repeat(has_added_token, np.diff(offsets))
    is_apostrophe = data == ord("'")
    is_preserved[1:] |= is_apostrophe[:-1]
    is_preserved[2:] |= is_apostrophe[:-2]
    is_preserved[:-1] |= data[1:] >= _FIRST_COMBINING_MARK_BYTE

    lower = data | _CASE_BIT
    is_masked = (lower >= ord("a")) & (lower <= ord("z")) & ~is_preserved | (
        lower == _PLACEHOLDER_BYTE
    )
    masked_data = np.where(is_masked, _match_case(data, _PLACEHOLDER_BYTE), data)
    return to_binary_array(masked_data, offsets), data[is_masked]


def unmask_letters(codepoints: np.ndarray, masked_letters: np.ndarray) -> None:
    """Restore the masked letters in place, using each placeholder's current case."""
    placeholder_indices = np.flatnonzero((codepoints | _CASE_BIT) == _PLACEHOLDER_BYTE)
    codepoints[placeholder_indices] = _match_case(
        codepoints[placeholder_indices], masked_letters
    )


def _match_case(reference: np.ndarray, letters: np.ndarray | int) -> np.ndarray:
    return reference - (reference & _PLACE_BITS) + (letters & _PLACE_BITS)


def _is_letter_agnostic(step: dict | None) -> bool:
    if step is None or step["type"] in _LETTER_AGNOSTIC_STEPS:
        return True
    if step["type"] == "Sequence":
        return all(
            map(_is_letter_agnostic, step.get("normalizers", step.get("pretokenizers")))
        )
    if step["type"] == "Split" or (
        step["type"] == "Replace" and step["content"] == " "
    ):
        pattern = step["pattern"].get("Regex")
        return bool(pattern) and not re.search(
            r"[A-Za-z\\]", _LETTER_AGNOSTIC_SYNTAX.sub("", pattern)
        )
    return False
