"""Score texts with a language model.

A small model is memory-mapped by every task and scored map-side, with no shuffle. If the model is
larger, or its storage is not mounted, n-grams are shuffled to their shards and the results are
shuffled back. The shuffle volume is several times the input size, so texts are processed in
sequential batches (waves), each of which frees its shuffle files before the next one starts. Both
strategies produce the same scores.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import list_sums, concat_ranges
from skyledger.llm.columns import pack_row, unpack_row
from skyledger.llm.ngrams.exchange import lookup_text_ngrams, text_digest
from skyledger.llm.ngrams.grams import extract_ngrams
from skyledger.llm.ngrams.model import LanguageModel
from skyledger.llm.ngrams.trie import STEPS_PER_DECADE, Findings
from skyledger.llm.tasks import (
    releasing_shuffles,
    ship_package_to_executors,
    iter_text_slices,
)
from skyledger.operators.joins import join_lookup
from skyledger.workspace import checkpoint_dataframe

# Map-side scoring reads every shard for every slice of texts. Above roughly this model size,
# shuffling is cheaper.
MAX_MAPPED_BYTES = 1024**3

_RESULT_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_RESULT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items())


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
    waves: int = 4,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each full ``text``.

    ``score`` is the text's log10 probability. ``base_score`` is the unigram equivalent, with
    add-0.5 smoothing over the vocabulary plus one unknown token. ``n_known`` counts the tokens that
    occur in the training data. A null or empty text has only the end-of-text token. Identical texts
    and duplicate rows get the same scores, and empty input yields empty output.

    A model larger than ``max_mapped_bytes`` is queried in ``waves`` sequential batches. Each scans
    the texts and the model once, and needs only its share of the shuffle space.
    """
    if waves < 1:
        raise ValueError("There must be at least one wave")
    ship_package_to_executors(docs.sparkSession)
    if model.uri.startswith("file:") and model.num_bytes <= max_mapped_bytes:
        scored = _score_map_side(pack_row(docs), model)
    else:
        scored = _score_by_shuffle(pack_row(docs), model, waves)
    return unpack_row(scored, **{name: F.col(name) for name in _RESULT_TYPES})


def _score_map_side(rows: DataFrame, model: LanguageModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_shard = cache(model.open_shard)
        for texts in batches:
            for part in iter_text_slices(texts):
                ngrams, offsets = extract_ngrams(texts[part], model.order, model.common)
                results = model.look_up(ngrams, open_shard)
                yield _compute_text_scores(results, offsets, model).to_struct_array()

    scores = F.arrow_udf(score_batches, _RESULT_SCHEMA)("row.text")
    return rows.withColumn("scores", scores).select("row", "scores.*")


def _score_by_shuffle(rows: DataFrame, model: LanguageModel, waves: int) -> DataFrame:
    text = F.coalesce("row.text", F.lit(""))
    texts = rows.select(
        text.alias("text"), F.pmod(F.xxhash64(text), waves).alias("wave")
    )
    summarise = partial(_compute_text_scores, model=model)
    with releasing_shuffles(rows.sparkSession):
        scores = [
            checkpoint_dataframe(
                lookup_text_ngrams(
                    texts.filter(f"wave = {wave}"), model, summarise, _RESULT_SCHEMA
                )
            )
            for wave in range(waves)
        ]
    keyed = rows.withColumn("digest", text_digest(text))
    return join_lookup(keyed, reduce(DataFrame.union, scores), ["digest"])


def _compute_text_scores(
    found: Findings, offsets: np.ndarray, model: LanguageModel
) -> pa.RecordBatch:
    """Interpolate from the shortest context to the longest, then sum log probabilities per text."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    # A token's unigram count comes from the n-gram it starts: the next one, or the text's first
    # n-gram for the end-of-text token.
    counts = np.roll(found.counts, -1)
    counts[offsets[1:] - 1] = found.counts[starts]
    probs = (counts + 0.5) / (model.num_tokens + 0.5 * (model.vocabulary_size + 1))
    base_scores = np.add.reduceat(np.log10(probs), starts)

    positions = concat_ranges(np.zeros_like(starts), lengths)
    log_prob_per_step = -math.log(10) / STEPS_PER_DECADE
    for depth, steps in enumerate(zip(found.direct, found.backoff)):
        direct, backoff = (
            np.exp(log_prob_per_step * np.roll(values, depth)) for values in steps
        )
        probs = np.where(positions >= depth, direct + backoff * probs, probs)
    # Clip at 1, since quantisation error can push a probability slightly above it.
    scores = np.add.reduceat(np.log10(np.minimum(probs, 1)), starts)
    columns = lengths, list_sums(counts > 0, offsets), base_scores, scores
    return pa.record_batch(dict(zip(_RESULT_TYPES, columns)))
