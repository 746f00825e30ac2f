"""A trained language model: a directory with one trie file per shard and a small metadata file."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from skyledger.llm.arrays import find_run_starts
from skyledger.llm.ngrams.grams import argsort_by_prefix, route_to_shards
from skyledger.llm.ngrams.trie import Findings, Trie
from skyledger.sources.files import Folder

_METADATA_FILE = "model.json"


def shard_uri(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/shard-{shard:07d}.trie"


class HotContexts(NamedTuple):
    """Contexts split across all shards, with the global statistics that no single shard holds."""

    # Sorted context hashes.
    prefixes: np.ndarray
    counts: np.ndarray
    direct: np.ndarray
    backoff: np.ndarray
    # Offset, in quantisation steps, added to the values the shards store for each context's successors.
    correction: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The metadata a task needs to query the shards stored under ``uri``."""

    uri: str
    order: int
    num_shards: int
    num_bytes: int
    # Total and distinct token counts of the training data.
    num_tokens: int
    vocabulary_size: int
    # Hashes of the frequent words that are encoded as short codes.
    common: np.ndarray
    hot: HotContexts

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        folder = Folder(spark, path)
        fields = json.loads(folder.read_text(_METADATA_FILE))
        prefixes, *values = fields.pop("hot")
        hot = HotContexts(np.array(prefixes, np.uint64), *np.array(values, np.int64))
        return cls(
            folder.uri,
            common=np.array(fields.pop("common"), np.uint64),
            hot=hot,
            **fields,
        )

    def publish(self, folder: Folder) -> None:
        """Write the metadata file, which marks the model as complete."""
        fields = {name: value for name, value in vars(self).items() if name != "uri"}
        folder.publish_text(
            _METADATA_FILE, json.dumps(fields, default=np.ndarray.tolist)
        )

    def open_shard(self, shard: int) -> Trie:
        return Trie.open(shard_uri(self.uri, shard))

    def look_up(
        self, ngrams: np.ndarray, open_shard: Callable[[int], Trie]
    ) -> Findings:
        """Look up each n-gram in its shard. ``open_shard`` is the task's cached shard loader."""
        shards, hot_indices = route_to_shards(
            ngrams, self.hot.prefixes, self.num_shards
        )
        sort_idx = argsort_by_prefix(ngrams)
        sort_idx = sort_idx[np.argsort(shards[sort_idx], kind="stable")]
        sorted_ngrams = ngrams.take(sort_idx, axis=1)
        starts = find_run_starts(shards[sort_idx])
        shard_results = [
            open_shard(shard).look_up(queries)
            for shard, queries in zip(
                shards[sort_idx[starts]].tolist(), np.hsplit(sorted_ngrams, starts[1:])
            )
        ]
        inverse_idx = np.empty_like(sort_idx)
        inverse_idx[sort_idx] = np.arange(len(sort_idx))
        results = Findings(
            *[
                np.hstack(parts).take(inverse_idx, axis=-1)
                for parts in zip(*shard_results)
            ]
        )

        for depth, context_idx in enumerate(hot_indices):
            ngram_idx = np.flatnonzero(context_idx >= 0)
            context_idx = context_idx[ngram_idx]
            if depth:
                results.direct[depth - 1, ngram_idx] = self.hot.direct[context_idx]
            else:
                results.counts[ngram_idx] = self.hot.counts[context_idx]
            results.backoff[depth, ngram_idx] = self.hot.backoff[context_idx]
            results.direct[depth, ngram_idx] += self.hot.correction[context_idx]
        return results
