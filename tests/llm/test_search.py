"""Tests that MaxScore top-k search matches brute-force scoring."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import jobs, jobs_sql
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.search import InvertedIndex, quantise_vectors, top_k
from tests.comparison import assert_matches_sql
from tests.llm import corpus

SPARSE_VECTORS = st.dictionaries(st.integers(0, 12), st.integers(-4, 9), max_size=10)


def inner_product(query, vector):
    return sum(weight * vector.get(term, 0) for term, weight in query.items())


def to_numpy_arrays(*vectors):
    terms = np.array([term for vector in vectors for term in vector], np.int64)
    return terms, np.array(
        [weight for vector in vectors for weight in vector.values()], np.int64
    )


def build_inverted_index(vectors):
    return InvertedIndex(
        *to_numpy_arrays(*vectors),
        lengths_to_offsets([len(vector) for vector in vectors])
    )


def create_vectors_df(spark, vectors):
    rows = [
        (vector_id, list(vector), list(vector.values()))
        for vector_id, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, "id long, terms array<int>, weights array<long>")


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=40), SPARSE_VECTORS, st.integers(1, 5)
)
def test_single_shard_matches_brute_force(vectors, query, k):
    rows, scores = build_inverted_index(vectors).best(*to_numpy_arrays(query), k)
    expected = sorted(
        (-inner_product(query, vector), row) for row, vector in enumerate(vectors)
    )
    assert list(zip(-scores, rows)) == expected[:k]


def test_skips_full_traversal_of_non_essential_posting_lists(monkeypatch):
    common_terms = dict.fromkeys(range(1, 8), 1)
    index = build_inverted_index([common_terms | {0: 50}] * 5 + [common_terms] * 1000)
    traversed_slots = []
    original_traverse = index._traverse

    def traverse_spy(scores, slots, factors):
        traversed_slots.extend(slots)
        original_traverse(scores, slots, factors)

    monkeypatch.setattr(index, "_traverse", traverse_spy)
    rows, scores = index.best(*to_numpy_arrays(common_terms | {0: 1}), 3)
    assert (list(rows), list(scores)) == ([0, 1, 2], [57] * 3)
    assert len(traversed_slots) == 2


def test_merges_shards_and_blocks_breaking_ties_by_lowest_id(spark):
    rng = random.Random(2)
    vectors = {
        n: {t: rng.randint(-3, 3) for t in rng.sample(range(9), n % 7)}
        for n in range(300)
    }
    vectors |= {n: {1: 3, 2: 3} for n in range(0, 300, 3)}
    vectors_df = corpus.with_conflicting_columns(create_vectors_df(spark, vectors))
    duplicated_df = vectors_df.union(vectors_df)
    result = top_k(
        duplicated_df.filter("id % 10 = 0"),
        duplicated_df,
        4,
        rows_per_shard=90,
        queries_per_block=25,
    )
    expected = []
    for query_id in range(0, 300, 10):
        ranked = sorted(
            (-inner_product(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:4], 1)
        ]
    assert sorted(map(tuple, result.collect())) == expected


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0, 7.0]),
        (2, []),
        (3, [3e38, 3e38]),
        (None, [1.0, 1.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [1.0, -math.inf])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = quantise_vectors(embeddings_df, "vec_id", "embedding")
    actual = sorted(top_k(vectors_df, vectors_df).collect())
    assert (
        {row.query_id for row in actual} == {row.id for row in actual} == {0, 1, 2, 3}
    )
    assert actual[:3] == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 1024 * 512 - 1024),
        (0, 3, 2, 0),
    ]


def test_malformed_sparse_vector_does_not_misalign_other_weights(spark):
    rows = [
        (1, [0, 1], [9]),
        (2, [0], [9, 9]),
        (3, [0, None], [9, 9]),
        (4, [0], [None]),
    ]
    rows += [(5, None, None), (6, [0, 1], [1, 2]), (7, [1], [3])]
    vectors_df = spark.createDataFrame(
        rows, "id long, terms array<int>, weights array<long>"
    )
    assert sorted(top_k(vectors_df, vectors_df).collect()) == [
        (6, 1, 7, 6),
        (7, 1, 6, 6),
    ]


def test_handles_empty_inputs_and_single_vector(spark):
    single_df = create_vectors_df(spark, {1: {0: 2}})
    empty_df = create_vectors_df(spark, {})
    assert (
        top_k(single_df, empty_df).collect()
        == top_k(empty_df, single_df).collect()
        == []
    )
    assert top_k(single_df, single_df).collect() == []
    assert top_k(single_df, single_df, skip_own_id=False).collect() == [(1, 1, 1, 4)]


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.NEAREST_EMBEDDINGS, sample_dir)
