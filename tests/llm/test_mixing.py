"""Tests that mixing closely meets per-source targets and samples documents without bias."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, jobs_sql, mixing
from skyledger.llm.mixing import apply_mix, plan_mix, cyclic_source_weights
from tests.comparison import assert_matches_sql
from tests.llm import corpus


def assert_meets_targets(plan_rows):
    for source in {row.source for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_redistributes_excess_budget_of_capped_sources_iteratively(spark):
    sizes = {"B": 10, "a": 100, "é": 90, None: 400}
    docs = corpus.documents(
        spark, ["w " * size for size in sizes.values()], list(sizes)
    )
    plan_df = plan_mix(docs, cyclic_source_weights([3, 1, 2]), budget=1.5)
    # Of 900 words, B is capped at 20 and é at 180. The other 700 are split 1:3 between a and null.
    expected = {"B": 20, "a": 175, "é": 180, None: 525}
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        expected
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(1)
    texts = ["w " * rng.randint(1, 60) for _ in range(3000)]
    docs = corpus.documents(spark, texts, rng.choices("abcd", [10, 3, 3, 1], k=3000))
    plan_rows = sorted(plan_mix(docs, F.lit(1), budget=1.2).collect())
    assert_meets_targets(plan_rows)
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in plan_rows)
    assert plan_rows == sorted(
        plan_mix(docs.repartition(7), F.lit(1), budget=1.2).collect()
    )
    assert plan_rows != sorted(plan_mix(docs, F.lit(1), budget=1.2, seed=1).collect())


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "repeat('w ', int(pow(8, id % 3))) AS text"
    )
    plan_df = plan_mix(docs, F.lit(1), budget=0.3)
    means = [mean for _, mean in plan_df.groupBy("size").avg("copies").collect()]
    np.testing.assert_allclose(means, [0.3] * 3, atol=0.015)


def test_plan_and_apply_handle_edge_case_rows(spark):
    rows = [(n, text, None, "s", None) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [(None, f"nameless {n}", None, "s", None) for n in range(20)]
    rows += [(50, "twice over", None, None, None)] * 2 + [
        (51, "w " * 500_000, None, "t", None)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_corpus_df(spark, "documents", rows)
    )
    plan_df = plan_mix(
        docs, F.when(F.col("source").eqNullSafe("t"), 2.0).otherwise(1.0), budget=1.6
    )
    plan_rows = plan_df.collect()
    mixed_df = apply_mix(docs, plan_df)
    assert len(plan_rows) == len(rows)
    assert_meets_targets(plan_rows)
    assert all(row.copies == 0 for row in plan_rows if row.size == 0)
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    assert mixed_df.columns == docs.columns
    corpus.assert_preserves_conflicting_columns(mixed_df)


def test_excludes_unweighted_sources_and_respects_caps_with_excess_budget(spark):
    docs = corpus.documents(spark, ["a b", "c d", "e f"], ["x", "y", "z"])
    weight = F.expr("map('x', 1, 'y', 0)[source]")
    assert [
        row.copies for row in sorted(plan_mix(docs, weight, budget=9).collect())
    ] == [2, 0, 0]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = corpus.documents(spark, texts)
    plan_df = jobs.plan_default_mix(docs)
    assert [(row.target, row.copies) for row in plan_df.collect()] == [(0, 0)] * len(
        texts
    )
    assert apply_mix(docs, plan_df).isEmpty()


def test_job_counts_words_and_allocates_full_budget(spark, sample_dir):
    result = jobs.mix_sources(spark, sample_dir)
    sizes_df = result.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, jobs_sql.DOCUMENT_AND_SOURCE_SIZES, sample_dir)
    rows = result.collect()
    assert_meets_targets(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
