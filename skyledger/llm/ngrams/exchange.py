"""Shuffle-based n-gram lookup for models too large for a single machine.

Each slice of texts is a *sender*. It indexes its distinct n-grams in shard order and sends one
packed request to each shard, which responds in the same order. Responses sorted by shard therefore
line up with the request indices, so n-grams need no individual join key. An *index row* for each
text passes through the same shuffles and lists the n-gram index of each of its tokens.

Each sender deduplicates its n-grams, so frequent phrases do not cause skew across shards.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import from_binary_array, find_run_starts, to_binary_array
from skyledger.llm.ngrams.grams import (
    extract_ngrams,
    argsort_by_prefix,
    split_low_high_bits,
    packed_ngram_columns,
    merge_low_high_bits,
    route_to_shards,
)
from skyledger.llm.ngrams.model import LanguageModel
from skyledger.llm.ngrams.trie import Findings
from skyledger.llm.tasks import PackedShuffleLayout, iter_text_slices

# Appended to the request or response columns. The last two are null except in index rows.
_MESSAGE_METADATA_SCHEMA = "sender long, digest binary, numbers binary"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 join key of a text in the output of :func:`lookup_text_ngrams`."""
    return F.unhex(F.sha2(text, 256))


def lookup_text_ngrams(
    texts: DataFrame,
    model: LanguageModel,
    summarise: Callable[[Findings, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Return one row per distinct ``text``, with the columns of ``schema`` plus its ``digest``.

    ``text`` must not be null. ``summarise`` receives the per-token lookup results for a batch of
    texts, and the offsets of those texts.
    """

    def merge_responses(messages: pa.Table) -> pa.Table:
        responses, index_rows = _split_messages(messages)
        counts, *steps = _response_layout(model).unpack(
            responses.sort_by("destination")
        )
        indices, offsets = from_binary_array(
            index_rows["numbers"].combine_chunks(), np.int32
        )
        results = Findings(
            counts[indices], *np.split(np.stack(steps).take(indices, axis=1), 2)
        )
        return pa.table(summarise(results, offsets)).append_column(
            "digest", index_rows["digest"]
        )

    return (
        texts.select("text")
        .distinct()
        .withColumn("digest", text_digest("text"))
        # Sort so that a retried task produces the same slices and ids.
        .sortWithinPartitions("digest")
        .withColumn("serial", F.monotonically_increasing_id())
        .mapInArrow(
            partial(_build_requests, model),
            f"{_request_layout(model).schema}, {_MESSAGE_METADATA_SCHEMA}",
        )
        # Any task can read any shard, so skewed partitions can safely be split.
        .hint("rebalance", "destination")
        .sortWithinPartitions("destination")
        .mapInArrow(
            partial(_serve_requests, model),
            f"{_response_layout(model).schema}, {_MESSAGE_METADATA_SCHEMA}",
        )
        .groupBy("sender")
        .applyInArrow(merge_responses, f"{schema}, digest binary")
    )


def _request_layout(model: LanguageModel) -> PackedShuffleLayout:
    return PackedShuffleLayout(packed_ngram_columns(model.order))


def _response_layout(model: LanguageModel) -> PackedShuffleLayout:
    step_dtypes = {f"steps{i}": np.int16 for i in range(2 * (model.order - 1))}
    return PackedShuffleLayout({"counts": np.int64} | step_dtypes)


def _build_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        ngrams, offsets = extract_ngrams(texts["text"], model.order, model.common)
        shards, _ = route_to_shards(ngrams, model.hot.prefixes, model.num_shards)
        sort_idx = argsort_by_prefix(ngrams)
        sort_idx = sort_idx[np.argsort(shards[sort_idx], kind="stable")]
        starts = find_run_starts(*ngrams.take(sort_idx, axis=1))
        indices = np.empty(len(sort_idx), np.int32)
        indices[sort_idx] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(sort_idx))
        )

        unique_idx = sort_idx[starts]
        row_ids = texts["serial"].to_numpy()
        requests = _request_layout(model).pack(
            shards[unique_idx], *split_low_high_bits(ngrams.take(unique_idx, axis=1))
        )
        requests = requests.append_column(
            "sender", pa.repeat(row_ids[0], requests.num_rows)
        )
        index_rows = {
            "destination": (row_ids % model.num_shards).astype(np.int32),
            "sender": np.full(len(row_ids), row_ids[0]),
            "digest": texts["digest"],
            "numbers": to_binary_array(indices, offsets),
        }
        yield from _combine_messages(pa.table(requests), pa.table(index_rows))


def _serve_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_shard = lru_cache(maxsize=1)(model.open_shard)
    for messages in (
        batch[part] for batch in batches for part in iter_text_slices(batch["high0"])
    ):
        requests, index_rows = _split_messages(pa.table(messages))
        results = Findings.unknown(model.order, 0)
        if requests.num_rows:
            results = model.look_up(
                merge_low_high_bits(_request_layout(model).unpack(requests)), open_shard
            )
        _, offsets = from_binary_array(requests["low0"].combine_chunks(), np.uint16)
        columns = zip(
            _response_layout(model).dtypes,
            [results.counts, *results.direct, *results.backoff],
        )
        responses = {
            "destination": requests["destination"],
            **{name: to_binary_array(values, offsets) for name, values in columns},
            "sender": requests["sender"],
        }
        yield from _combine_messages(pa.table(responses), index_rows)


def _combine_messages(payloads: pa.Table, index_rows: pa.Table) -> list[pa.RecordBatch]:
    """Union request or response rows with index rows, filling missing columns with nulls."""
    return pa.concat_tables(
        [payloads, index_rows], promote_options="default"
    ).to_batches()


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    index_rows = messages.select(
        ["destination", "sender", "digest", "numbers"]
    ).drop_null()
    return messages.filter(messages["digest"].is_null()), index_rows
