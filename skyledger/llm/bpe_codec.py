"""Vectorized byte-level BPE for batches of texts, using forced-boundary splitting.

If two bytes are never adjacent within any vocabulary token, no merge can join them, so every
encoding has a token boundary between them. The fragments between such boundaries are encoded
independently and their tokens concatenated. Fragments are short and repeat often, so they are
deduplicated and then merged together in one vectorized batch.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    find_run_starts,
    to_binary_array,
    to_list_array,
)
from skyledger.llm.bpe_outlines import (
    supports_letter_masking,
    unmask_letters,
    mask_letters,
)

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)
# Within a batch, each added token is represented by a single code point, starting from this one.
_FIRST_ADDED_TOKEN_CODEPOINT = 0x100 + len(_UNPRINTABLE)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]
_NO_MERGE = np.iinfo(np.int32).max
_PROBE_TEXT = "It's a  probe,\n\n\t12 é  \r\n end. "


@lru_cache(maxsize=2)
def codec_for(definition: str) -> "Codec":
    """Return the codec for a tokenizer JSON definition, cached per process."""
    return Codec(definition)


class Codec:
    """A byte-level BPE tokenizer in the ``tokenizers`` format, with an optional end-of-word suffix.

    Unicode normalisation and pre-tokenization are delegated to that library. Raises ValueError if
    the tokenizer's output cannot be reproduced exactly.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spell = (
            self._spell_outlines
            if supports_letter_masking(config)
            else self._spell_each
        )

        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_letters = {
            token: chr(code)
            for code, token in enumerate(added_tokens, _FIRST_ADDED_TOKEN_CODEPOINT)
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._index_letters(
            model["vocab"], model["end_of_word_suffix"] or "", added_tokens
        )
        self._index_merges(model["vocab"], model["merges"])
        self._index_spellings(
            model["vocab"], added_tokens, is_byte_level=bool(config["decoder"])
        )
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != _encode_with_library(
            tokenizer, _PROBE_TEXT
        ):
            raise ValueError("The tokenizer's words must not run on into white space")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, piece_offsets = _split_into_pieces(texts)
        codepoints, is_word_end, codepoint_offsets = self._spell(pieces.dictionary)
        symbols = self._letter_ids[is_word_end.view(np.uint8), codepoints]

        boundaries = np.append(
            self.forced_boundaries(codepoints, is_word_end), len(codepoints)
        )
        fragments = to_binary_array(symbols, boundaries).dictionary_encode()
        merged = self._merge(*from_binary_array(fragments.dictionary, symbols.dtype))

        piece_token_ids = _concat_lists(
            merged.take(fragments.indices),
            np.searchsorted(boundaries, codepoint_offsets),
        )
        return _concat_lists(piece_token_ids.take(pieces.indices), piece_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        ids, offsets = from_list_array(token_ids)
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        token_bytes = self._spellings.take(ids[in_vocab].astype(np.int32))
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(in_vocab)[offsets], token_bytes
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def forced_boundaries(
        self, codepoints: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        """Return fragment start indices: at each word start and between unmergeable bytes."""
        codepoints = np.minimum(codepoints, _FIRST_ADDED_TOKEN_CODEPOINT)
        is_joinable = self._joinable[
            codepoints[:-1], codepoints[1:], is_word_end[1:].view(np.uint8)
        ]
        return np.flatnonzero(
            np.append(len(codepoints) > 0, is_word_end[:-1] | ~is_joinable)
        )

    def _spell_outlines(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Equivalent to :meth:`_spell_each`, but pre-tokenizes only the distinct masked pieces."""
        masked_pieces, masked_letters = mask_letters(pieces, self._added_letters)
        masked_pieces = masked_pieces.dictionary_encode()
        codepoints, is_word_end, offsets = self._spell_each(masked_pieces.dictionary)
        dictionary_indices = masked_pieces.indices.to_numpy()
        lengths = np.diff(offsets)[dictionary_indices]
        gather_indices = concat_ranges(offsets[dictionary_indices], lengths)
        codepoints = codepoints[gather_indices]
        unmask_letters(codepoints, masked_letters)
        return codepoints, is_word_end[gather_indices], lengths_to_offsets(lengths)

    def _spell_each(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize pieces into byte-level code points, end-of-word flags and piece offsets."""
        words, cumulative_word_counts = [], [0]
        for piece in pieces.to_pylist():
            for part in self._added_pattern.split(piece.decode(errors="replace")):
                if part in self._added_letters:
                    words.append(self._added_letters[part])
                else:
                    words += [
                        word for word, _ in self._find_words(self._normalise(part))
                    ]
            cumulative_word_counts.append(len(words))
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        is_word_end = np.zeros(len(codepoints), bool)
        is_word_end[offsets[1:] - 1] = True
        return codepoints, is_word_end, offsets[cumulative_word_counts]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Repeatedly apply each fragment's lowest-rank merge at every match until none remain."""
        num_fragments = len(offsets) - 1
        fragment_ids = np.repeat(np.arange(num_fragments), np.diff(offsets))
        ranks = self._ranks(symbols, fragment_ids, np.arange(len(symbols)))
        finished = [(fragment_ids[:0], symbols[:0])]
        while len(symbols):
            starts = find_run_starts(fragment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((fragment_ids[~is_active], symbols[~is_active]))

            left_indices = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            merged_ids = self._merged_ids[ranks[left_indices]]
            is_active[left_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            fragment_ids = fragment_ids[active_indices]
            ranks = ranks[active_indices]
            left_indices = np.searchsorted(active_indices, left_indices)
            symbols[left_indices] = merged_ids
            stale_indices = np.append(left_indices, left_indices[left_indices > 0] - 1)
            ranks[stale_indices] = self._ranks(symbols, fragment_ids, stale_indices)
        fragment_ids, symbols = map(np.concatenate, zip(*finished))
        lengths = np.bincount(fragment_ids, minlength=num_fragments)
        return to_list_array(
            symbols[np.argsort(fragment_ids, kind="stable")],
            lengths_to_offsets(lengths),
        )

    def _ranks(
        self, symbols: np.ndarray, fragment_ids: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each indexed symbol with the next symbol in its fragment."""
        right_indices = np.minimum(left_indices + 1, len(symbols) - 1)
        pair_indices = find_sorted_indices(
            self._pairs,
            symbols[left_indices].astype(np.int64) << 32 | symbols[right_indices],
        )
        has_merge = (
            (pair_indices >= 0)
            & (right_indices > left_indices)
            & (fragment_ids[left_indices] == fragment_ids[right_indices])
        )
        return np.where(has_merge, self._pair_ranks[pair_indices], _NO_MERGE)

    def _index_letters(
        self, vocabulary: dict[str, int], suffix: str, added_tokens: dict[str, int]
    ) -> None:
        """Build lookup tables by code point, with separate mid-word and end-of-word entries."""
        self._letter_ids = np.zeros(
            (2, _FIRST_ADDED_TOKEN_CODEPOINT + len(added_tokens)), np.int32
        )
        self._letter_ids[:, _FIRST_ADDED_TOKEN_CODEPOINT:] = list(added_tokens.values())
        for code in _CODEPOINT_TO_BYTE:
            self._letter_ids[:, code] = (
                vocabulary[chr(code)],
                vocabulary[chr(code) + suffix],
            )
        self._joinable = np.zeros(
            (_FIRST_ADDED_TOKEN_CODEPOINT + 1, _FIRST_ADDED_TOKEN_CODEPOINT + 1, 2),
            bool,
        )
        for token in vocabulary.keys() - added_tokens.keys():
            codes = list(map(ord, token.removesuffix(suffix)))
            for left, right in zip(codes, codes[1:]):
                self._joinable[left, right, 0] = True
            if len(codes) > 1 and token.endswith(suffix):
                self._joinable[codes[-2], codes[-1], 1] = True

    def _index_merges(self, vocabulary: dict[str, int], merges: list) -> None:
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        triples = [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges]
        left_ids, right_ids, self._merged_ids = np.array(triples).T
        self._pair_ranks = np.argsort(left_ids << 32 | right_ids).astype(np.int32)
        self._pairs = (left_ids << 32 | right_ids)[self._pair_ranks]
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self._merged_ids] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left_ids], rank_by_token[right_ids])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "A merge must come after the merges that make its two tokens"
            )

    def _index_spellings(
        self,
        vocabulary: dict[str, int],
        added_tokens: dict[str, int],
        is_byte_level: bool,
    ) -> None:
        """Build the id-to-bytes table. Without a decoder, raw tokens are joined with spaces."""
        bytes_by_id = [b""] * (max([*vocabulary.values(), *added_tokens.values()]) + 1)
        for token, token_id in (vocabulary | added_tokens).items():
            is_byte_encoded = is_byte_level and all(
                ord(char) in _CODEPOINT_TO_BYTE for char in token
            )
            token_bytes = (
                token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                if is_byte_encoded
                else token.encode()
            )
            bytes_by_id[token_id] = token_bytes
        self._spellings = pa.array(bytes_by_id)
        self._separator = b"" if is_byte_level else b" "


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("The tokenizer must be a byte-level BPE")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"The decoder {decoder['type']} is not supported")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"The option {option} is not supported")
    for token in config["added_tokens"]:
        is_normalised = token["normalized"] and config["normalizer"]
        has_options = token["single_word"] or token["lstrip"] or token["rstrip"]
        if is_normalised or has_options or re.search(r"\s", token["content"]):
            raise ValueError(f"The added token {token['content']!r} is not supported")


def _encode_with_library(tokenizer: Tokenizer, text: str) -> list[int]:
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer.encode(text, add_special_tokens=False).ids


def _split_into_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each whitespace run, and dictionary-encode to deduplicate the pieces."""
    data, offsets = from_binary_array(texts, np.uint8)
    is_space = _IS_SPACE[data]
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    preceding_bytes = (
        data[space_starts - 2].astype(np.int32) << 8 | data[space_starts - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = (
        is_boundary[offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _drop_overlapping_merges(left_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of equal symbols, starting from the left."""
    starts = find_run_starts(left_indices - np.arange(len(left_indices)))
    run_start_indices = np.repeat(
        left_indices[starts], np.diff(starts, append=len(left_indices))
    )
    return left_indices[(left_indices - run_start_indices) % 2 == 0]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
