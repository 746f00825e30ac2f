"""Train a sharded n-gram language model, counting all n-grams of a corpus in a single shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    from_list_array,
    find_sorted_indices,
    find_run_starts,
    to_list_array,
)
from skyledger.llm.ngrams.grams import (
    BOUNDARY_TOKEN,
    EMPTY_PREFIX,
    MAX_COMMON_WORDS,
    extend_prefix_hashes,
    extract_ngrams,
    argsort_by_prefix,
    split_low_high_bits,
    packed_ngram_columns,
    merge_low_high_bits,
    route_to_shards,
    encode_words,
)
from skyledger.llm.ngrams.model import HotContexts, LanguageModel, shard_uri
from skyledger.llm.ngrams.trie import DEFAULT_HOT_STEPS, Smoothing, Trie
from skyledger.llm.tasks import (
    PackedShuffleLayout,
    group_by_destination,
    releasing_shuffles,
    ship_package_to_executors,
    iter_text_slices,
)
from skyledger.sources.files import Folder
from skyledger.workspace import measured_snapshot, new_scratch_path

NGRAMS_PER_SHARD = 1_000_000

# Caps the size of the model metadata. Contexts beyond the cap are not split across shards.
MAX_HOT_CONTEXTS = 250_000

# A context is hot if the n-grams starting with it make up this fraction of the target shard size.
_HOT_CONTEXT_FRACTION = 1 / 8
_SAMPLES_PER_HOT_CONTEXT = 32
# Minimum occurrences within one text slice for a word to be considered for dictionary encoding.
_COMMON_WORD_MIN_COUNT = 3


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    grams_per_shard: int = NGRAMS_PER_SHARD,
) -> LanguageModel:
    """Train an n-gram language model on the ``text`` column, without pruning.

    Tokens are words, with A-Z lowercased, plus one end-of-text token per row. A null or empty text
    contributes only that token, and duplicate rows are each counted. Empty input produces a model
    with an empty vocabulary.

    The model is written to ``path`` (default: a new shared directory), which must not exist.
    Executors write their shards there directly, so it must be on a filesystem pyarrow supports.
    ``grams_per_shard`` limits task memory, at about 250 bytes per n-gram, and does not affect
    scores.
    """
    if not 2 <= order <= 8:
        raise ValueError("The order must lie between 2 and 8")
    spark = docs.sparkSession
    folder = Folder(spark, path or new_scratch_path(spark, "language-model"))
    folder.create()
    ship_package_to_executors(spark)
    texts, uri = docs.select("text"), folder.uri
    common_words, hot_contexts, num_shards = _plan_layout(texts, order, grams_per_shard)
    layout = PackedShuffleLayout({"counts": np.int32, **packed_ngram_columns(order)})

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _iter_ngram_batches(batches, order, common_words):
            ngrams = ngrams.take(argsort_by_prefix(ngrams), axis=1)
            run_starts = find_run_starts(*ngrams)
            counts = np.diff(run_starts, append=ngrams.shape[1])
            ngrams = ngrams.take(run_starts, axis=1)
            yield layout.pack(
                route_to_shards(ngrams, hot_contexts, num_shards)[0],
                counts,
                *split_low_high_bits(ngrams),
            )

    def build_shard(key: tuple, packed_table: pa.Table) -> pa.Table:
        counts, *bit_halves = layout.unpack(packed_table)
        trie, shard_stats = Trie.build(
            merge_low_high_bits(bit_halves), counts, hot_contexts, smoothing
        )
        num_bytes = trie.save(shard_uri(uri, key[0].as_py())) * (
            shard_stats[0] == EMPTY_PREFIX
        )
        return pa.table(
            [*shard_stats, num_bytes],
            ["prefix", "parent", "count", "cold", "num_bytes"],
        )

    # Add a placeholder row per shard so that empty shards also get a file.
    placeholders = spark.range(num_shards, numPartitions=1).selectExpr(
        "int(id) AS destination"
    )
    packed_counts = texts.mapInArrow(count_ngrams, layout.schema)
    with releasing_shuffles(spark):
        prefix_stats = (
            group_by_destination(
                packed_counts.unionByName(placeholders, allowMissingColumns=True),
                num_shards,
            )
            .applyInArrow(
                build_shard,
                "prefix long, parent long, count long, cold long, num_bytes long",
            )
            .groupBy("prefix", "parent")
            .sum("count", "cold", "num_bytes")
            .toArrow()
        )
    model = _build_model(
        prefix_stats,
        smoothing,
        uri=uri,
        order=order,
        num_shards=num_shards,
        common=common_words,
    )
    model.publish(folder)
    return model


def _iter_ngram_batches(
    batches: Iterator[pa.RecordBatch], order: int, common_words: np.ndarray
) -> Iterator[np.ndarray]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield extract_ngrams(batch["text"][row_slice], order, common_words)[0]


def _plan_layout(
    texts: DataFrame, order: int, grams_per_shard: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the common words, hot contexts and shard count. None of these affect scores."""
    hot_threshold = grams_per_shard * _HOT_CONTEXT_FRACTION
    sample_rate = min(1.0, _SAMPLES_PER_HOT_CONTEXT / hot_threshold)

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _iter_ngram_batches(batches, order - 1, np.zeros(0, np.uint64)):
            words, counts = np.unique(ngrams[0], return_counts=True)
            is_frequent = (counts >= _COMMON_WORD_MIN_COUNT) & (words != BOUNDARY_TOKEN)
            yield _to_count_batch(
                words[None, is_frequent], counts[is_frequent], is_context=False
            )
            ngrams = ngrams[
                :,
                np.random.default_rng(words.sum()).random(ngrams.shape[1])
                < sample_rate,
            ]
            for length in range(1, order):
                yield _to_count_batch(
                    ngrams[:length], np.ones(ngrams.shape[1], np.int64), is_context=True
                )

    sampled_counts, metrics = measured_snapshot(
        texts.mapInArrow(
            sample_counts, "words array<long>, count long, is_context boolean"
        )
        .groupBy("words", "is_context")
        .agg(F.sum("count").alias("count")),
        tokens=F.expr("sum(if(is_context AND size(words) = 1, count, 0))"),
    )

    def collect_most_frequent(
        condition: str, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # This ordering places each context after all of its prefixes.
        ranked = sampled_counts.filter(condition).orderBy(
            F.desc("count"), F.size("words"), "words"
        )
        hashes, offsets = from_list_array(ranked.limit(limit).toArrow()["words"])
        return hashes.view(np.uint64), offsets

    common_words, _ = collect_most_frequent("NOT is_context", MAX_COMMON_WORDS)
    hashes, offsets = collect_most_frequent(
        f"is_context AND count >= {hot_threshold * sample_rate}", MAX_HOT_CONTEXTS
    )
    words = encode_words(hashes, common_words)
    hot_contexts = np.full(len(offsets) - 1, EMPTY_PREFIX, np.uint64)
    for position in range(order - 1):
        active = np.flatnonzero(np.diff(offsets) > position)
        hot_contexts[active] = extend_prefix_hashes(
            hot_contexts[active], words[offsets[active] + position]
        )
    return (
        common_words,
        np.sort(hot_contexts),
        max(1, math.ceil((metrics["tokens"] or 0) / sample_rate / grams_per_shard)),
    )


def _to_count_batch(
    ngrams: np.ndarray, counts: np.ndarray, is_context: bool
) -> pa.RecordBatch:
    words = to_list_array(ngrams.T.ravel(), np.arange(len(counts) + 1) * len(ngrams))
    flags = np.full(len(counts), is_context)
    return pa.record_batch({"words": words, "count": counts, "is_context": flags})


def _build_model(
    prefix_stats: pa.Table, smoothing: Smoothing, **model_kwargs
) -> LanguageModel:
    """Build the model from prefix statistics summed across shards. The empty prefix sorts first."""
    sort_order = np.argsort(prefix_stats["prefix"].to_numpy().view(np.uint64))
    prefixes, parents, counts, num_cold, num_bytes = (
        c.to_numpy()[sort_order] for c in prefix_stats.columns
    )
    prefixes = prefixes.view(np.uint64)
    parents = find_sorted_indices(prefixes, parents.view(np.uint64))[1:]
    num_successors = num_cold + np.bincount(parents, minlength=len(prefixes))
    denominator_steps = smoothing.whole_steps(counts)
    hot_contexts = HotContexts(
        prefixes[1:],
        counts[1:],
        direct=smoothing.direct_steps(counts[1:], denominator_steps[parents]),
        backoff=smoothing.backoff_steps(num_successors[1:], denominator_steps[1:]),
        correction=denominator_steps[1:] - DEFAULT_HOT_STEPS,
    )
    return LanguageModel(
        num_bytes=int(num_bytes[0]),
        num_tokens=int(counts[0]),
        vocabulary_size=int(num_successors[0]),
        hot=hot_contexts,
        **model_kwargs,
    )
