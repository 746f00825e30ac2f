"""Tests that each pipeline stage correctly transforms the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus: IDs 0-99 are clean, 100-119 exact or near duplicates, the rest junk or empty."""
    clean_texts = [corpus.generate_text(seed, 150) for seed in range(100)]
    duplicates = clean_texts[:10] + [
        corpus.apply_random_edits(text, 1, 1) for text in clean_texts[10:20]
    ]
    texts = (
        clean_texts
        + duplicates
        + [corpus.junk(seed) for seed in range(200, 230)]
        + [None, ""]
    )
    sources = [("books", "web", "web", None)[n % 4] for n in range(len(texts))]
    path = tmp_path_factory.mktemp("corpus")
    corpus.documents(spark, texts, sources).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n < 120), 0) for n in range(150) if n % 3]
    corpus.create_corpus_df(spark, "labels", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, folder, tmp_path):
    tokenized = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    filtered, deduplicated, mixed = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert sorted(row.doc_id for row in filtered) == list(range(120))
    assert sorted(row.doc_id for row in deduplicated) == list(range(100))
    # The books and null sources are capped at 50 documents each, which leaves 50 for web.
    assert Counter(row.source for row in mixed) == {"books": 50, "web": 50, None: 50}
    assert set(mixed) <= set(deduplicated)
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 150 for row in tokenized)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    long_text = corpus.generate_text(1, 100_000)
    rows = [(1, long_text, None, None, None)] * 2 + [
        (None, "Nameless words.", "en", None, 1)
    ]
    rows += [(2, None, None, None, None), (3, "", "en", "web", 0)]
    result = stage(
        spark,
        corpus.with_conflicting_columns(
            corpus.create_corpus_df(spark, "documents", rows)
        ),
        folder,
    )
    id_counts = Counter(row.doc_id for row in result.collect())
    if name == "mix":
        assert id_counts.keys() == {1, None} and id_counts[1] in (2, 4)
    else:
        expected = {"quality": [1, 1, None], "near_duplicates": [1, None, 2, 3]}
        assert id_counts == Counter(expected.get(name, [1, 1, None, 2, 3]))
    if name != "tokens":
        assert tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert stage(spark, corpus.documents(spark, []), folder).collect() == []
