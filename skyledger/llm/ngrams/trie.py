"""A model shard, stored as a trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Nodes in each level are sorted by parent and word. *Pointers* hold the offset of each node's
children in the next level. A child is stored as its word ID plus the last value of the previous
parent's children, so each level is one increasing sequence. Looking up a word after a context is
then a successor search for that context's base value plus the word ID.

Probabilities are quantised to *steps*: their negative log10, in integer units of 1/32.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from skyledger.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    find_run_starts,
)
from skyledger.llm.ngrams.elias_fano import EliasFano
from skyledger.llm.ngrams.grams import CODE_LIMIT, EMPTY_PREFIX, extend_prefix_hashes

STEPS_PER_DECADE = 32

# Sentinel for unseen n-grams, equivalent to a probability of effectively zero.
UNSEEN_STEPS = 9000

# Placeholder for a hot context's log count, since each shard only has a partial count.
DEFAULT_HOT_STEPS = 6 * STEPS_PER_DECADE


def quantise_log10(value: np.ndarray) -> np.ndarray:
    return np.rint(STEPS_PER_DECADE * np.log10(value)).astype(np.int16)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting, with a prior ``strength`` for the shorter context.

    P(word | context) = direct + backoff * P(word | shorter context), where direct is
    (count - discount) / (context count + strength), and backoff is the remaining probability mass.
    """

    discount: float = 0.85
    strength: float = 4.0

    def __post_init__(self):
        if not 0 <= self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount must lie in [0, 1), and the strength must be positive"
            )

    def whole_steps(self, context_counts: np.ndarray) -> np.ndarray:
        return quantise_log10(context_counts + self.strength)

    def direct_steps(
        self, counts: np.ndarray, denominator_steps: np.ndarray
    ) -> np.ndarray:
        return denominator_steps - quantise_log10(counts - self.discount)

    def backoff_steps(
        self, num_successors: np.ndarray, denominator_steps: np.ndarray
    ) -> np.ndarray:
        return denominator_steps - quantise_log10(
            self.strength + self.discount * num_successors
        )


class Findings(NamedTuple):
    """Lookup results for a batch of n-grams. Row ``d`` uses the first d + 1 words as context."""

    # Unigram count of each n-gram's first word.
    counts: np.ndarray
    direct: np.ndarray
    backoff: np.ndarray

    @classmethod
    def unknown(cls, order: int, size: int) -> "Findings":
        shape = (order - 1, size)
        return cls(
            np.zeros(size, np.int64),
            np.full(shape, UNSEEN_STEPS, np.int16),
            np.zeros(shape, np.int16),
        )


class Trie:
    """A single shard as a set of named arrays, held in memory or memory-mapped from its file."""

    def __init__(self, arrays: dict[str, np.ndarray] | None = None):
        self.arrays = arrays or {}

    @classmethod
    def build(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        hot_contexts: np.ndarray,
        smoothing: Smoothing,
    ) -> tuple["Trie", np.ndarray]:
        """Build a trie from n-gram counts and return it with this shard's prefix statistics.

        The statistics have one column for the empty prefix and one per hot prefix. The rows are the
        prefix hash, parent hash, count and number of cold (non-hot) successors.
        """
        trie = cls()
        vocab, word_ids = trie._put_words(ngrams)
        nodes = word_ids[0]
        prefixes = extend_prefix_hashes(EMPTY_PREFIX, vocab)
        totals = np.bincount(nodes, counts, len(vocab)).astype(np.int64)
        is_hot, parent_prefixes = find_sorted_indices(
            hot_contexts, prefixes
        ) >= 0, np.zeros_like(prefixes)
        trie._put_sequence("counts", lengths_to_offsets(totals))
        prefix_stats = [
            [
                [EMPTY_PREFIX],
                [EMPTY_PREFIX],
                [totals.sum()],
                [np.sum(~is_hot & (totals > 0))],
            ]
        ]

        for depth, next_word_ids in enumerate(word_ids[1:]):
            edges, nodes = np.unique(
                nodes * len(vocab) + next_word_ids, return_inverse=True
            )
            parents, labels = np.divmod(edges, len(vocab))
            num_successors = np.bincount(parents, minlength=len(totals))
            child_totals = np.bincount(nodes, counts).astype(np.int64)
            denominator_steps = np.where(
                is_hot, DEFAULT_HOT_STEPS, smoothing.whole_steps(totals)
            )
            trie._put_children(depth, num_successors, labels)
            trie._put_steps(
                f"backoff{depth}",
                smoothing.backoff_steps(num_successors, denominator_steps),
            )
            trie._put_steps(
                f"direct{depth}",
                smoothing.direct_steps(child_totals, denominator_steps[parents]),
            )

            child_prefixes = extend_prefix_hashes(prefixes[parents], vocab[labels])
            is_hot_child = is_hot[parents] & (
                find_sorted_indices(hot_contexts, child_prefixes) >= 0
            )
            num_cold = num_successors - np.bincount(
                parents[is_hot_child], minlength=len(totals)
            )
            columns = (
                prefixes.view(np.int64),
                parent_prefixes.view(np.int64),
                totals,
                num_cold,
            )
            prefix_stats.append([column[is_hot] for column in columns])
            parent_prefixes = prefixes[parents]
            prefixes = child_prefixes
            totals, is_hot = child_totals, is_hot_child
        return trie, np.hstack(prefix_stats)

    def look_up(self, ngrams: np.ndarray) -> Findings:
        """Traverse the trie for each n-gram. Adjacent n-grams share lookups of a common prefix."""
        result = Findings.unknown(*ngrams.shape)
        active = np.arange(ngrams.shape[1])
        nodes = np.zeros_like(active)
        for depth, words in enumerate(ngrams, -1):
            words = words[active]
            run_starts = find_run_starts(nodes, words)
            run_ids = np.repeat(
                np.arange(len(run_starts)), np.diff(run_starts, append=len(active))
            )
            next_nodes, exists = self._numbers(words[run_starts])
            if depth >= 0:
                next_nodes, is_child = self._child(depth, nodes[run_starts], next_nodes)
                exists &= is_child
            is_match = exists[run_ids]
            active = active[is_match]
            nodes = next_nodes[run_ids[is_match]]
            if depth < 0:
                start, end = self._bounds("counts", nodes)
                result.counts[active] = end - start
            else:
                result.direct[depth, active] = self._steps(f"direct{depth}", nodes)
            if depth + 1 < len(result.backoff):
                result.backoff[depth + 1, active] = self._steps(
                    f"backoff{depth + 1}", nodes
                )
        return result

    def save(self, uri: str) -> int:
        """Write the shard atomically, so task retries are safe, and return its size in bytes."""
        filesystem, path = _resolve_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in self.arrays.items()
        }
        batch = pa.record_batch(columns)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)
        return batch.nbytes

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a shard file, or read it into memory if the filesystem is not local."""
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls({name: batch[name].values.to_numpy() for name in batch.schema.names})

    def _numbers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's shard-local ID and a mask of the words that have one."""
        [num_codes] = self.arrays["num_codes"].tolist()
        exists = words < num_codes
        rare_indices = np.flatnonzero(words >= CODE_LIMIT)
        word_ids = (words * exists).view(np.int64)
        ranks, exists[rare_indices] = self._sequence("rare_words").successor(
            words[rare_indices]
        )
        word_ids[rare_indices] = num_codes + ranks
        return word_ids, exists

    def _put_words(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Store the vocabulary (common-word codes first); return it and the n-grams as word IDs."""
        is_rare = ngrams >= CODE_LIMIT
        word_ids = (ngrams * ~is_rare).view(np.int64)
        num_codes = word_ids.max(initial=0) + 1
        rare_words, ranks = np.unique(ngrams[is_rare], return_inverse=True)
        word_ids[is_rare] = num_codes + ranks
        self.arrays["num_codes"] = np.array([num_codes])
        self._put_sequence("rare_words", rare_words)
        return np.append(np.arange(num_codes, dtype=np.uint64), rare_words), word_ids

    def _child(
        self, depth: int, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the child node for each (parent, label) pair and a mask of those that exist."""
        start, end = self._bounds(f"pointers{depth}", parents)
        children = self._sequence(f"children{depth}")
        bases = _read_deduplicated(children.at, start)
        positions, is_equal = children.successor((bases + labels + 1).view(np.uint64))
        return positions - 1, is_equal & (positions <= end)

    def _put_children(
        self, depth: int, num_successors: np.ndarray, labels: np.ndarray
    ) -> None:
        pointers = lengths_to_offsets(num_successors)
        has_children = num_successors > 0
        bases = lengths_to_offsets(labels[pointers[1:][has_children] - 1] + 1)[:-1]
        values = np.repeat(bases, num_successors[has_children]) + labels + 1
        self._put_sequence(f"pointers{depth}", pointers)
        self._put_sequence(f"children{depth}", np.append(0, values))

    def _bounds(self, name: str, nodes: np.ndarray) -> list[np.ndarray]:
        return [
            _read_deduplicated(self._sequence(name).at, nodes + offset)
            for offset in (0, 1)
        ]

    def _sequence(self, name: str) -> EliasFano:
        return EliasFano(
            *[self.arrays[f"{name}.{field}"] for field in EliasFano._fields]
        )

    def _put_sequence(self, name: str, values: np.ndarray) -> None:
        for field, array in EliasFano.encode(values)._asdict().items():
            self.arrays[f"{name}.{field}"] = array

    def _steps(self, name: str, nodes: np.ndarray) -> np.ndarray:
        return self.arrays[name][nodes] + self.arrays[f"{name}.least"]

    def _put_steps(self, name: str, steps: np.ndarray) -> None:
        """Store steps as one-byte deltas, or wider if they span over eight orders of magnitude."""
        self.arrays[f"{name}.least"] = min_steps = steps.min(initial=0, keepdims=True)
        deltas = steps - min_steps
        self.arrays[name] = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))


def _read_deduplicated(read_fn, indices: np.ndarray) -> np.ndarray:
    run_starts = find_run_starts(indices)
    return np.repeat(
        read_fn(indices[run_starts]).view(np.int64),
        np.diff(run_starts, append=len(indices)),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path
