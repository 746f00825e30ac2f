"""Tests that BPE encoding and decoding exactly match the Hugging Face tokenizers library."""

import hashlib
import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import bpe, jobs
from skyledger.llm.bpe_codec import Codec
from skyledger.llm.bpe_outlines import supports_letter_masking, mask_letters
from skyledger.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.plans import get_physical_plan

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\u180e\u200b\u0301\u0345'sΣİa1é!",
    *["  ", "'ll", "'RE", "the", "aaaaa", "😀", "q", "Q", "\u212a", "\uff51", "\u05b0"],
    *["</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=14
).map("".join)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def codec_and_library(name):
    return Codec(Path(get_tokenizer_path(name)).read_text()), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = codec_and_library(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(token_ids).to_pylist() == decoded


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_edge_case_texts_match_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_long_runs_and_first_two_unicode_planes_match_reference(name):
    letters = "".join(np.random.default_rng(0).choice(list("acgt"), 50_000))
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_tokenizer(
        name, ["a" * 100_001, "=" * 9999, " " * 999, letters, "x  ".join(chars)]
    )


def test_splits_words_at_byte_pairs_absent_from_vocabulary():
    codec, reference = codec_and_library(WORD_LEVEL)
    assert not any("qj" in token for token in reference.get_vocab())
    letters = np.array([ord(letter) for letter in "iraqjazz"])
    assert codec.forced_boundaries(letters, np.arange(8) == 7).tolist() == [0, 4]


def test_letter_masking_preserves_contractions_accents_and_added_tokens():
    pieces = [" House,", " we'll", " cafe\u0301", " a<|end|>"]
    masked_pieces, original_letters = mask_letters(
        pa.array([piece.encode() for piece in pieces]), ["<|end|>"]
    )
    expected = [" Qqqqq,", " qq'll", " qqqe\u0301", " a<|end|>"]
    assert masked_pieces.cast(pa.string()).to_pylist() == expected
    assert original_letters.tobytes() == b"Housewecaf"


@pytest.mark.parametrize(
    "step",
    [{"type": "NFKC"}, {"type": "Replace", "pattern": {"Regex": "ab"}, "content": " "}],
)
def test_letter_sensitive_normalizer_disables_masking(step):
    config = json.loads(Path(get_tokenizer_path(WORD_LEVEL)).read_text())
    assert supports_letter_masking(config)
    config["normalizer"]["normalizers"].append(step)
    assert not supports_letter_masking(config)
    text = "a table, a \uff51uiet house"
    config_json = json.dumps(config)
    expected = (
        Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )
    assert Codec(config_json).encode(pa.array([text])).to_pylist() == [expected]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(get_tokenizer_path(WORD_LEVEL)).read_text())
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="must come after"):
        Codec(json.dumps(config))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(config))


def test_byte_level_round_trip_is_lossless(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(1, 1000) * 1200]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    result = bpe.decode(
        bpe.encode(docs.union(docs), get_tokenizer_path(BYTE_LEVEL)),
        get_tokenizer_path(BYTE_LEVEL),
    )
    decoded = [row.decoded for row in result.select("decoded").collect()]
    assert decoded == [text or "" for text in texts] * 2
    assert "Exchange" not in get_physical_plan(result)
    corpus.assert_preserves_conflicting_columns(result)
    assert (
        bpe.encode_and_decode(
            corpus.documents(spark, []), get_tokenizer_path(WORD_LEVEL)
        ).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    )
    rows = bpe.decode(encoded_df, get_tokenizer_path(WORD_LEVEL)).collect()
    assert [row.decoded for row in rows] == ["", '! "']


def test_job_checksums_match_reference(spark, sample_dir):
    _, reference = codec_and_library(WORD_LEVEL)
    rows_by_id = corpus.collect_by_id(jobs.tokenize_documents(spark, sample_dir))
    for doc in read_corpus_table(spark, sample_dir, "documents").collect():
        token_ids = reference.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), reference.decode(
            token_ids, skip_special_tokens=False
        )
        checksums = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert rows_by_id.pop(doc.doc_id) == (doc.doc_id, len(token_ids), *checksums)
    assert not rows_by_id
