"""Tests that trie scores match a dictionary-based n-gram model, regardless of sharding."""

import bisect
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import jobs, tasks
from skyledger.llm.ngrams.elias_fano import EliasFano
from skyledger.llm.ngrams.model import LanguageModel
from skyledger.llm.ngrams.scoring import score_texts
from skyledger.llm.ngrams.training import train_language_model
from skyledger.llm.ngrams.trie import STEPS_PER_DECADE, Smoothing
from skyledger.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.plans import get_physical_plan

END_TOKEN = " "
INTEGER_STRATEGY = st.one_of(
    st.integers(0, 40), st.integers(0, 10**6), st.integers(0, 2**64 - 1)
)
TRAINING_TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    *[
        f"{corpus.generate_text(seed % 150, 40)} of the {seed % 60} of the end"
        for seed in range(200)
    ],
]
EVALUATION_TEXTS = [
    *TRAINING_TEXTS[:40],
    *[corpus.generate_text(seed, 30) for seed in range(900, 920)],
    "of the unseen one",
]


class ReferenceLanguageModel:
    """Dictionary-based reference model. ``quantise`` simulates the trie's quantisation."""

    def __init__(self, texts, order, quantise=lambda value: value):
        self.order, self.rounded = order, quantise
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.totals = Counter()
        self.successors = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (END_TOKEN, *corpus.split_words(text), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        num_successors = self.successors[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.5) / (total + 0.5 * (num_successors + 1))
        discounted_count = self.rounded(count - Smoothing.discount) if count else 0
        backoff = self.rounded(Smoothing.strength + Smoothing.discount * num_successors)
        return (discounted_count + backoff * self.chance(ngram[1:])) / self.rounded(
            total + Smoothing.strength
        )

    def results(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(min(self.chance(ngram), 1)) for ngram in ngrams),
        )


def to_steps(value):
    return 10 ** (round(STEPS_PER_DECADE * math.log10(value)) / STEPS_PER_DECADE)


def results(scored_df):
    columns = "n_tokens", "n_known", "base_score", "score"
    return np.array(scored_df.orderBy("doc_id").select(*columns).collect())


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        corpus.documents(spark, TRAINING_TEXTS), grams_per_shard=600
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(INTEGER_STRATEGY, max_size=300), st.lists(INTEGER_STRATEGY, max_size=20)
)
def test_elias_fano_lookups_match_sorted_list(values, extra_queries):
    values, queries = sorted(values), values + extra_queries
    sequence = EliasFano.encode(np.array(values, np.uint64))
    assert sequence.at(np.arange(len(values))).tolist() == values
    indices, is_match = sequence.successor(np.array(queries, np.uint64))
    assert indices.tolist() == [bisect.bisect_left(values, value) for value in queries]
    assert is_match.tolist() == [value in values for value in queries]


def test_elias_fano_bits_per_value_is_bounded():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert (
        8 * sum(part.nbytes for part in EliasFano.encode(values)) / len(values) < 13.5
    )


@pytest.mark.parametrize(
    "order, grams_per_shard", [(2, 900), (3, 600), (3, 10**6), (5, 600)]
)
def test_scores_match_reference_model(spark, order, grams_per_shard):
    train_df = corpus.documents(spark, TRAINING_TEXTS)
    eval_df = corpus.documents(spark, EVALUATION_TEXTS)
    model = train_language_model(train_df, order=order, grams_per_shard=grams_per_shard)
    reference = ReferenceLanguageModel(TRAINING_TEXTS, order, to_steps)
    assert (model.num_tokens, model.vocabulary_size) == (
        reference.totals[()],
        reference.successors[()],
    )
    map_side_df = score_texts(eval_df, model)
    shuffled_df = score_texts(eval_df, model, max_mapped_bytes=0)
    assert "Exchange" not in get_physical_plan(map_side_df)
    np.testing.assert_allclose(
        results(map_side_df), [reference.results(text) for text in EVALUATION_TEXTS]
    )
    np.testing.assert_array_equal(results(shuffled_df), results(map_side_df))


def test_quantised_scores_approximate_exact_distribution(spark, model):
    exact_model = ReferenceLanguageModel(TRAINING_TEXTS, 3)
    tokens = [ngram[0] for ngram in exact_model.counts if len(ngram) == 1] + [
        "never seen"
    ]
    for context in [("of", "the"), (END_TOKEN,), ("never seen", "of")]:
        assert sum(
            exact_model.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)
    actual = results(score_texts(corpus.documents(spark, EVALUATION_TEXTS), model))
    errors = actual[:, 3] - [exact_model.results(text)[3] for text in EVALUATION_TEXTS]
    assert np.abs(errors / actual[:, 0]).max() < 0.03


def test_skewed_context_is_balanced_across_shards(spark, tmp_path):
    docs = spark.range(10_000).selectExpr("'of the ' || id AS text")
    model = train_language_model(docs, str(tmp_path / "a model"), grams_per_shard=4000)
    shard_sizes = [shard.stat().st_size for shard in tmp_path.glob("a model/*.trie")]
    assert len(shard_sizes) == model.num_shards >= 8
    assert max(shard_sizes) < 1.5 * min(shard_sizes)


def test_saved_model_reloads_and_cannot_be_overwritten(spark, model):
    docs = corpus.documents(spark, EVALUATION_TEXTS)
    loaded_model = LanguageModel.load(spark, model.uri)
    np.testing.assert_array_equal(
        results(score_texts(docs, loaded_model)), results(score_texts(docs, model))
    )
    with pytest.raises(FileExistsError):
        train_language_model(docs, model.uri)


@pytest.mark.parametrize("max_mapped_bytes", [0, 10**9])
def test_handles_edge_case_rows_and_empty_input(spark, model, max_mapped_bytes):
    rows = [
        (None, "of the end"),
        (1, "of the end"),
        (1, "of the end"),
        (2, "of the " * 600_000),
    ]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    scored_df = score_texts(docs, model, max_mapped_bytes)
    actual = results(scored_df)
    assert (actual[:3] == actual[0]).all() and list(actual[3, :2]) == [1_200_001] * 2
    corpus.assert_preserves_conflicting_columns(scored_df, replaced=["score"])
    assert (
        score_texts(corpus.documents(spark, []), model, max_mapped_bytes).collect()
        == []
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_shuffle_scoring_handles_many_duplicates_without_broadcast(
    spark, model, settings, waves
):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'of the ' || id, 'of the end') AS text",
        "map(1, id) tags",
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = score_texts(docs, model, max_mapped_bytes=0, waves=waves)
        np.testing.assert_array_equal(
            results(shuffled_df), results(score_texts(docs, model))
        )


def test_scores_are_unchanged_with_multiple_shards_per_task(spark, model, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_DELIVERY_TASKS", 2)
    retrained_model = train_language_model(
        corpus.documents(spark, TRAINING_TEXTS), grams_per_shard=600
    )
    docs = corpus.documents(spark, EVALUATION_TEXTS)
    assert retrained_model.num_shards > 2
    np.testing.assert_array_equal(
        results(score_texts(docs, retrained_model)), results(score_texts(docs, model))
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(corpus.documents(spark, []))
    assert results(score_texts(corpus.documents(spark, ["a b"]), model)).tolist() == [
        [3, 0, 0, 0]
    ]


def test_job_uses_80_20_split_and_beats_unigram_baseline(spark, training_dir):
    docs = sorted(read_corpus_table(spark, training_dir, "documents").collect())
    is_held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    reference = ReferenceLanguageModel(
        [doc.text for doc, held_out in zip(docs, is_held_out) if not held_out], 1
    )
    rows = sorted(jobs.score_language(spark, training_dir).collect())
    assert [row.held_out for row in rows] == is_held_out
    assert {row.train_tokens for row in rows} == {reference.totals[()]}
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    np.testing.assert_allclose(
        actual, [reference.results(doc.text)[:3] for doc in docs]
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
