"""Preconfigured jobs that run the corpus operators on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, chat, mixing, quality, search, sharding, urls
from skyledger.llm.columns import in_fold
from skyledger.llm.ngrams.scoring import score_texts
from skyledger.llm.ngrams.training import train_language_model
from skyledger.llm.similarity.join import JaccardJoin
from skyledger.llm.similarity.shingles import SimilarityConfig
from skyledger.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return the manifest of a deterministic shuffle into shards with equal row counts.

    Whole documents are sharded, and the manifest describes the sharded output.
    ``size`` is the byte length of the text plus the id; null text counts as 0 bytes. The checksum
    lets a data loader verify each document. ``law`` records that shards are balanced by row count.
    ``grown_shard`` is null because adding a shard would reassign all rows.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, num_shards).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a 1.5-epoch data mix."""
    return plan_default_mix(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact top-k neighbours of every 100th vector by integer inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = search.quantise_vectors(embeddings, "vec_id", "embedding")
    return search.top_k(vectors.filter("id % 100 = 0"), vectors, k).withColumnRenamed(
        "id", "vec_id"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components by word-trigram Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, SimilarityConfig(words=3, threshold=0.9)).classes()


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter is held out from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.with_quality(
        docs, fit_default_quality_model(spark, docs, data_dir)
    )
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a trigram model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold("doc_id", 1, 5).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.num_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenize_with_checksums(docs, tokenizer_path).drop("token_ids")


def rotate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example and loss mask for each participant in each conversation."""
    return chat.render_per_participant(
        read_corpus_table(spark, data_dir, "conversations")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, or by the fraction of junk pages under its URL template."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.classify_urls(pages, urls.is_junk_page("html"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def fit_default_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality model on ``docs`` and the ``labels`` table, excluding the held-out quarter."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.fit_to_labels(docs, labels.filter(~_is_label_held_out()))


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch data mix with at most two copies of each document."""
    weight = mixing.cyclic_source_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weight, budget=1.5, max_copies=2)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's ``token_ids``, token count, and SHA-256 of the ids and the decoded text.

    The default tokenizer is loaded from the directory in the TOKENIZER_DIR environment variable.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.encode_and_decode(docs.select("doc_id", "text"), path).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _is_label_held_out() -> Column:
    return in_fold("doc_id", 2, 4)
