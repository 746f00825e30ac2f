"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import jobs, jobs_sql
from skyledger.llm.similarity import neighbourhoods
from skyledger.llm.similarity.join import JaccardJoin, drop_near_duplicates
from skyledger.llm.similarity.shingles import SimilarityConfig, build_shingle_sets
from skyledger.llm.similarity.tiles import build_bitmaps
from tests.comparison import assert_matches_sql
from tests.llm import corpus


def shingles(text, width):
    words = corpus.split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similarity_links(texts, config):
    """Return each text's shingle count and component ID, and the Jaccard scores of similar pairs.

    Pairs include only the first occurrence of each distinct shingle set.
    """
    shingle_sets = [shingles(text, config.words) for text in texts]
    threshold, component_ids, edges = (
        Fraction(str(config.threshold)),
        list(range(len(shingle_sets))),
        {},
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        union = len(left) + len(right) - overlap
        if overlap and Fraction(overlap, union) >= threshold:
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
            if shingle_sets.index(left) == i and shingle_sets.index(right) == j:
                edges[i, j] = overlap / union
    return [
        (len(shingle_set), component_id)
        for shingle_set, component_id in zip(shingle_sets, component_ids)
    ], edges


def generate_edge_case_texts():
    """Generate edge-case texts for the similarity join.

    Includes clusters near every threshold and band boundary, a long transitive chain, shared
    boilerplate and very short texts.
    """
    rng = random.Random(0)
    texts = list(corpus.EDGE_CASE_TEXTS) * 2
    for seed, length in enumerate([6, 9, 14, 21, 30, 43, 62, 90, 133, 200]):
        base_text = corpus.generate_text(seed, length)
        texts += [
            corpus.apply_random_edits(base_text, n, rng.randint(0, 1 + length // 20))
            for n in range(8)
        ]
        texts += [
            " ".join(base_text.split()[: length * numerator // 20])
            for numerator in range(15, 21)
        ]
    dense_cluster_text = corpus.generate_text(50, 100)
    texts += [
        corpus.apply_random_edits(dense_cluster_text, n, rng.randint(1, 5))
        for n in range(150)
    ]
    chain_words = corpus.generate_text(51, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        f"{corpus.generate_text(100 + n, rng.randint(1, 40))} {corpus.generate_text(52, 60)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, shingles_per_block, crowd",
    [
        (SimilarityConfig(3, 0.9), 1500, 16),
        (SimilarityConfig(5, 0.8), 900, 2),
        (SimilarityConfig(1, 0.5), 250_000, 16),
    ],
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, similarity, shingles_per_block, crowd
):
    monkeypatch.setattr(neighbourhoods, "CROWD", crowd)
    texts = generate_edge_case_texts()
    expected_components, expected_pairs = brute_force_similarity_links(
        texts, similarity
    )
    join = JaccardJoin(corpus.documents(spark, texts), similarity, shingles_per_block)
    rows = sorted(join.classes().collect())
    assert [(row.n_shingles, row.component_id) for row in rows] == expected_components
    pairs = join.pairs().collect()
    assert len(pairs) == len(expected_pairs) > 100
    assert {
        (left_id, right_id): jaccard for left_id, right_id, jaccard in pairs
    } == pytest.approx(expected_pairs)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    letters = "a b c d e f g h i j"
    long_text = corpus.generate_text(7, 200_000)
    texts = [
        letters,
        letters[:-2],
        letters[:-4],
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) * 8 // 10],
    ]
    rows = sorted(
        JaccardJoin(corpus.documents(spark, texts), SimilarityConfig(1, 0.9))
        .classes()
        .collect()
    )
    assert [row.component_id for row in rows[:3]] == [0, 0, 2]
    expected, _ = brute_force_similarity_links(texts, SimilarityConfig(1, 0.9))
    assert [(row.n_shingles, row.component_id) for row in rows] == expected


def test_dense_cluster_matches_near_duplicate_in_another_partition(spark):
    text = corpus.generate_text(1, 200)
    docs = corpus.documents(spark, [f"{text} ending{n}" for n in range(41)])
    partitioned_df = (
        docs.filter("doc_id < 40").coalesce(1).union(docs.filter("doc_id = 40"))
    )
    assert {
        row.component_id for row in JaccardJoin(partitioned_df).classes().collect()
    } == {0}


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [
        corpus.apply_random_edits(corpus.generate_text(1), n, n) for n in range(40)
    ]
    bitmaps = build_bitmaps(build_shingle_sets(pa.array(texts), 3))
    for i, j in combinations(range(40), 2):
        diff_size = len(shingles(texts[i], 3) ^ shingles(texts[j], 3))
        assert (
            diff_size / 2
            <= np.bitwise_count(bitmaps[i] ^ bitmaps[j]).sum()
            <= diff_size
        )


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    texts = [
        f"{corpus.generate_text(n, 200)} {corpus.generate_text(-1000, 60)}"
        for n in range(300)
    ]
    assert JaccardJoin(corpus.documents(spark, texts))._members.isEmpty()


def test_deduplication_keeps_one_row_per_component(spark):
    text = corpus.generate_text(1)
    other_text = corpus.generate_text(2)
    rows = [
        (5, text),
        (3, f"{text} More."),
        (9, text.replace("a", "A")),
        (7, other_text),
        (7, other_text),
    ]
    rows += [(1, None), (2, None), (4, ""), (None, text), (None, text)]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 7, 1, 2, 4, None, None]
    )
    assert deduplicated_df.columns == docs.columns
    corpus.assert_preserves_conflicting_columns(deduplicated_df)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_no_pairs(spark, texts):
    join = JaccardJoin(corpus.documents(spark, texts))
    assert sorted(join.classes().collect()) == [(n, 0, n, n) for n in range(len(texts))]
    assert join.pairs().collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.NEAR_DUPLICATE_CLASSES, sample_dir)
