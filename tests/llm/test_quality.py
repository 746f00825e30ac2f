"""Tests that the quality model correctly ranks and classifies unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import jobs, quality
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm import corpus
from tests.plans import get_physical_plan


def labelled(spark, seeds):
    texts = [
        corpus.generate_text(seed, 20 + seed % 200) if seed % 5 else corpus.junk(seed)
        for seed in seeds
    ]
    labels = [(n, int(seed % 5 > 0), None) for n, seed in enumerate(seeds)]
    return corpus.documents(spark, texts), corpus.create_corpus_df(
        spark, "labels", labels
    )


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_to_labels(*labelled(spark, range(200)), max_rows=60)


def test_text_statistics_match_hand_computed_values():
    features = compute_text_statistics(pa.array(["Go go go go 42!!", "", "go go"]))
    actual = dict(zip(STATISTIC_NAMES, features[0]))
    expected = {
        "capitals": (1 / 16) ** 0.5,
        "digits": (2 / 16) ** 0.5,
        "odd_words": 1 / 5,
        "short_words": 4 / 5,
        "word_variety": np.log(4) / np.log(7),
        "commonest_word": 3 / 5,
        "doubled_words": 3 / 5,
        "repeated_triples": 1 / 5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    np.testing.assert_array_equal(
        features[2:], compute_text_statistics(pa.array(["go go"]))
    )
    assert features.min() >= 0 and features.max() <= 1


def test_filter_keeps_unseen_prose_and_drops_unseen_junk(spark, model):
    docs, labels = labelled(spark, range(1000, 1200))
    filtered_df = quality.filter_good_quality(docs, model)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (
        corpus.collect_by_id(filtered_df).keys()
        == corpus.collect_by_id(labels.filter("quality = 1")).keys()
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    clean_text = corpus.generate_text(1, 2000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        clean_text,
        clean_text,
        clean_text + f" {corpus.junk(0)}" * 2000,
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    scored_df = quality.with_quality(docs, model)
    rows = scored_df.orderBy("doc_id").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert rows[-3].score == rows[-2].score > 0.7 > rows[-1].score
    corpus.assert_preserves_conflicting_columns(scored_df, replaced=["score"])
    assert quality.with_quality(corpus.documents(spark, []), model).collect() == []


def test_fit_is_unaffected_by_dirty_labels_and_join_strategy(spark, settings, model):
    docs, labels = labelled(spark, range(200))
    dirty_labels = corpus.create_corpus_df(
        spark, "labels", [(None, 0, 0), (1, None, 0), (2, 7, 0), (999, 0, 0), (0, 1, 0)]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refitted_model = quality.fit_to_labels(
            docs.repartition(3), labels.union(labels).union(dirty_labels), 60
        )
    assert refitted_model == model


def test_prefilter_reduces_sort_input_without_changing_model(spark, monkeypatch):
    docs, labels = labelled(spark, range(1500))
    original_shortlist = quality._shortlist
    row_counts = []

    def shortlist_spy(*args):
        candidates_df = original_shortlist(*args)
        row_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(quality, "_shortlist", shortlist_spy)
    prefiltered_model = quality.fit_to_labels(docs, labels, max_rows=20)
    assert len(row_counts) == 2 and all(10 <= count <= 120 for count in row_counts)
    monkeypatch.setattr(quality, "_SPARE_LOTS", 1500)
    assert quality.fit_to_labels(docs, labels, max_rows=20) == prefiltered_model
    assert row_counts[2:] == [1200, 300]


@pytest.mark.parametrize("labels", [[], [(0, 1, 0)], [(0, 0, 0)]])
def test_accepts_all_non_empty_texts_when_a_label_class_is_missing(spark, labels):
    docs = corpus.documents(spark, ["some words", "!!!", None])
    model = quality.fit_to_labels(
        docs, corpus.create_corpus_df(spark, "labels", labels)
    )
    assert [row.predicted for row in quality.with_quality(docs, model).collect()] == [
        1,
        1,
        0,
    ]


def test_preference_model_filters_at_calibrated_quantile(spark):
    pairs = [
        (corpus.generate_text(seed), corpus.junk(seed + 500)) for seed in range(40)
    ]
    model = quality.fit_to_preferences(
        spark.createDataFrame(pairs, "better string, worse string")
    )
    docs, labels = labelled(spark, range(1000, 1100))
    ids_by_quantile = {
        quantile: corpus.collect_by_id(
            quality.filter_good_quality(
                docs, quality.calibrate_threshold(model, docs, quantile)
            )
        ).keys()
        for quantile in (0, 0.2, 0.5, 1)
    }
    assert [len(ids) for ids in ids_by_quantile.values()] == [100, 80, 50, 0]
    assert (
        ids_by_quantile[0.2]
        == corpus.collect_by_id(labels.filter("quality = 1")).keys()
    )


def test_uninformative_preference_pairs_produce_zero_weights(spark):
    for pairs in ([], [(None, ""), ("the same", "the same")] * 2):
        pairs_df = spark.createDataFrame(pairs, "better string, worse string")
        assert not any(quality.fit_to_preferences(pairs_df).weights)


def test_job_has_high_per_class_recall_on_held_out_labels(spark, training_dir):
    labels = read_corpus_table(spark, training_dir, "labels")
    held_out_df = jobs.score_quality(spark, training_dir).filter("held_out")
    rows = held_out_df.join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
