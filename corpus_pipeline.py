"""Four-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents`` and drop any others. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import jobs, mixing, quality
from skyledger.llm.similarity.join import drop_near_duplicates
from skyledger.llm.similarity.shingles import SimilarityConfig
from skyledger.llm.tables import read_corpus_table
from skyledger.workspace import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including texts that are null or have no words.

    The classifier is trained on the labels in ``data_dir``. Rows are scored on text alone, so
    duplicate rows and rows with nulls in other columns are kept if their text passes.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return quality.filter_good_quality(
        docs, jobs.fit_default_quality_model(spark, docs, data_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by five-word shingle similarity of at least 0.8.

    Duplicate rows are kept once. Rows without words or without an id are kept unclustered.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(words=5, threshold=0.8)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample each row zero, one or two times so that every source meets its target share of words.

    A null source is treated like any other. Rows that share an id are sampled equally often, and
    texts that are null or have no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.apply_mix(docs, jobs.plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded text.

    A document sampled twice by the mix produces two rows. A null or empty text has no tokens.
    """
    return jobs.tokenize_with_checksums(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mix", mix_to_target_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final result.

    Each stage writes Parquet to a directory named after it, which the next stage reads.
    ``output_dir`` defaults to a new shared scratch directory. A stage fails if its output exists.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
