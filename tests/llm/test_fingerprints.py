"""Tests that fingerprints estimate the Jaccard similarity of the full LZ78 phrase sets."""

import pytest

from skyledger.llm.fingerprints import (
    extract_lz78_phrases,
    estimate_jaccard,
    with_fingerprints,
)
from tests.llm import corpus
from tests.plans import get_physical_plan


def exact_jaccard_similarity(left, right):
    left = extract_lz78_phrases(left or "")
    right = extract_lz78_phrases(right or "")
    return len(left & right) / len(left | right) if left or right else 1.0


def estimate_similarities(spark, pairs, sketch_size):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    fingerprints_df = with_fingerprints(
        pairs_df, {"a": "first", "b": "second"}, sketch_size
    )
    return [
        value
        for [value] in fingerprints_df.select(
            estimate_jaccard("a", "b", sketch_size)
        ).collect()
    ]


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("aababcabcda") == {"a", "ab", "abc", "abcd"}
    assert extract_lz78_phrases("😀😀😀é") == {"😀", "😀😀", "é"}


def test_estimate_is_exact_when_all_phrases_fit_in_sketch(spark):
    pairs = [
        (left, right)
        for left in corpus.EDGE_CASE_TEXTS
        for right in corpus.EDGE_CASE_TEXTS
    ]
    assert estimate_similarities(spark, pairs, 1000) == [
        pytest.approx(exact_jaccard_similarity(*pair)) for pair in pairs
    ]


def test_estimate_is_within_tolerance_for_long_texts(spark):
    text = corpus.generate_text(1, 3000)
    other_text = corpus.generate_text(2, 3000)
    pairs = [
        (text, text[:prefix_len] + other_text[prefix_len:])
        for prefix_len in range(0, len(text), 1500)
    ]
    for estimate, pair in zip(estimate_similarities(spark, pairs, 512), pairs):
        assert estimate == pytest.approx(exact_jaccard_similarity(*pair), abs=0.07)


def test_very_long_text_is_not_truncated(spark):
    text = corpus.generate_text(3, 300_000)
    identical_score, truncated_score = estimate_similarities(
        spark, [(text, text), (text, text[:-200_000])], 128
    )
    assert identical_score == 1 and 0.7 < truncated_score < 1


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs = corpus.documents(spark, [None, "", "same", "same"])
    result = with_fingerprints(corpus.with_conflicting_columns(docs.union(docs)))
    fingerprints = [row.fingerprint for row in result.orderBy("doc_id").collect()]
    assert (
        fingerprints == [[]] * 4 + [sorted(fingerprints[4])] * 4
        and len(fingerprints[4]) == 4
    )
    corpus.assert_preserves_conflicting_columns(result)
    assert "Exchange" not in get_physical_plan(result)
    assert with_fingerprints(corpus.documents(spark, [])).collect() == []
