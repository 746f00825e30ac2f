"""Candidate generation: split each size band into groups so that no similar pair spans two groups.

Comparing all pairs in a band would be quadratic in the corpus size. Instead, the hash range is
split into more partitions than the number of shingles in which two similar sets of the band can
differ, so they must agree on an entire partition (Arasu, Ganti and Kaushik, 2006). A *key* is the
signature of a set's shingles in one partition. If similar sets differ in at most ``d`` shingles,
they share one of their ``d + 1`` rarest keys (prefix filtering). Sets connected through these rare
keys form a candidate group (``neighbourhood``). Most sets have enough unique keys to be in no
group, even if they share boilerplate.

The ``ticket`` column identifies a band entry: one set in one band. Hash collisions between keys or
entry IDs can only enlarge a candidate group, so they cause no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skyledger.llm import arrays
from skyledger.llm.similarity.shingles import (
    BAND_UPPER_BOUNDS,
    ShingleSets,
    SimilarityConfig,
    get_size_band,
    build_shingle_sets,
)
from skyledger.llm.tasks import (
    PackedShuffleLayout,
    group_by_destination,
    iter_text_slices,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import get_shuffle_partitions
from skyledger.workspace import checkpoint_dataframe

KEYS_PER_TASK = 1_000_000

# A key is hot if it occurs in more than this many sets of one slice. Hot keys rank as the most
# frequent, and their entries beyond this limit are salted across all tasks to avoid skew.
CROWD = 16

# Extra partitions let a set skip its most frequent keys.
_PARTS_PER_DIFFERENCE = 1.25
_EXTRA_PARTS = 8

_CROWDED_HOLDERS = np.iinfo(np.int32).max
_KEY_PARCELS = PackedShuffleLayout({"marks": np.int64, "tickets": np.int64})


def assign_size_bands(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per input row and size band in which it could have a match.

    ``size`` and ``digest`` describe the shingle set, and ``is_home`` flags the band containing its
    own size. Identical sets get the same entry IDs (``ticket``). ``spare`` is the number of ``keys``
    that the prefix filter may skip.
    """

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _build_band_entries(batch[row_slice], similarity)

    return docs.mapInArrow(
        build_entries,
        "doc_id long, size long, digest binary, is_home boolean, ticket long, spare long, "
        "keys array<long>",
    )


def find_candidate_groups(
    keys: DataFrame, num_keys: int, tickets: DataFrame
) -> DataFrame:
    """Return ``ticket`` and group ID (``neighbourhood``) for band entries that may have a match.

    ``keys`` needs the columns ``ticket`` and ``keys``; ``tickets`` needs ``ticket`` and ``spare``.
    """
    frequency_window = Window.partitionBy("ticket").orderBy(
        F.desc("holders"), F.desc("meeting")
    )
    edges = checkpoint_dataframe(
        _find_shared_keys(keys, num_keys)
        .join(tickets.groupBy("ticket").agg(F.min("spare").alias("spare")), "ticket")
        .withColumn("passed", F.sum("num_keys").over(frequency_window))
        .filter("passed > spare")
        .select("ticket", "meeting")
        .distinct()
    )
    components = connected_components(edges).toDF("ticket", "component")
    members = edges.select("ticket").distinct().join(components, "ticket", "left")
    return members.selectExpr("ticket", "coalesce(component, ticket) AS neighbourhood")


def _build_band_entries(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = build_shingle_sets(docs["text"], similarity.words)
    digests = [xxh3_128_digest(sets.one(row)) for row in range(docs.num_rows)]
    min_bands = get_size_band(similarity.smallest_partner(sets.sizes))
    own_bands = get_size_band(sets.sizes)
    row_indices = np.repeat(np.arange(docs.num_rows), own_bands - min_bands + 1)
    bands = arrays.concat_ranges(min_bands, own_bands - min_bands + 1)

    sizes = sets.sizes[row_indices]
    is_own_band = bands == own_bands[row_indices]
    max_match_sizes = np.where(
        is_own_band, similarity.largest_partner(sizes), BAND_UPPER_BOUNDS[bands]
    )
    prefix_lengths = similarity.most_differences(sizes, max_match_sizes) + 1
    salts = (bands + 1).astype(np.uint64) * arrays.GOLDEN_GAMMA
    keys, key_counts = _hash_set_partitions(
        sets.take(row_indices), BAND_UPPER_BOUNDS[bands], salts, similarity
    )
    # Sets with too few keys might agree only on empty partitions. Add a sentinel key for that case.
    needs_sentinel = (key_counts < prefix_lengths) & (sizes > 0)
    keys = np.insert(
        keys,
        arrays.lengths_to_offsets(key_counts)[:-1][needs_sentinel],
        salts[needs_sentinel],
    )
    set_ids = np.frombuffer(b"".join(digests), np.uint64)[::2]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "size": sizes,
            "digest": pa.array(digests).take(row_indices),
            "is_home": is_own_band,
            "ticket": (set_ids[row_indices] + salts).view(np.int64),
            "spare": np.maximum(key_counts - prefix_lengths, 0),
            "keys": arrays.to_list_array(
                keys, arrays.lengths_to_offsets(key_counts + needs_sentinel)
            ),
        }
    )


def _hash_set_partitions(
    sets: ShingleSets,
    upper_bounds: np.ndarray,
    salts: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each non-empty partition of each set, and the number of hashes per set."""
    max_differences = similarity.most_differences(
        upper_bounds, similarity.largest_partner(upper_bounds)
    )
    num_partitions = (max_differences * _PARTS_PER_DIFFERENCE + _EXTRA_PARTS).astype(
        np.uint64
    )
    set_indices = np.repeat(np.arange(len(upper_bounds)), sets.sizes)
    starts = arrays.find_run_starts(
        set_indices, (sets.hashes >> 32) * num_partitions[set_indices] >> 32
    )
    keys = arrays.mix64(
        np.add.reduceat(sets.hashes, starts) + salts[set_indices[starts]]
    )
    return keys, np.bincount(set_indices[starts], minlength=len(upper_bounds))


def _find_shared_keys(keys: DataFrame, num_keys: int) -> DataFrame:
    """Count each entry's shared keys by key frequency (``holders``) and bucket ID (``meeting``).

    Every set containing a key gets the same two values for it, so they define a consistent key
    order across all sets.
    """
    num_tasks = max(
        get_shuffle_partitions(keys.sparkSession), math.ceil(num_keys / KEYS_PER_TASK)
    )
    hot_key_threshold = CROWD

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_counts = batch["keys"].value_lengths().to_numpy()
            for row_slice in arrays.slice_by_weight(key_counts, KEYS_PER_TASK):
                yield _pack_keys_for_shuffle(
                    batch[row_slice], num_tasks, hot_key_threshold
                )

    packed = keys.select("ticket", "keys").mapInArrow(pack_batches, _KEY_PARCELS.schema)
    return group_by_destination(packed, num_tasks).applyInArrow(
        _count_sets_per_key, "ticket long, holders int, meeting long, num_keys int"
    )


def _pack_keys_for_shuffle(
    batch: pa.RecordBatch, num_tasks: int, hot_key_threshold: int
) -> pa.RecordBatch:
    """Pack keys and entry IDs by destination, using each key's lowest bit as a hot-key flag."""
    entry_ids, first_indices = np.unique(batch["ticket"].to_numpy(), return_index=True)
    keys, offsets = arrays.from_list_array(batch["keys"].take(first_indices))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    entry_ids = np.repeat(entry_ids, np.diff(offsets))[order]
    starts = arrays.find_run_starts(keys)
    frequencies = np.diff(starts, append=len(keys))
    needs_salt = (
        arrays.concat_ranges(np.zeros_like(frequencies), frequencies)
        >= hot_key_threshold
    )
    flagged_keys = keys & ~1 | np.repeat(frequencies > hot_key_threshold, frequencies)
    destinations = ((keys + entry_ids * needs_salt) & 0xFFFFFFFF) % num_tasks
    return _KEY_PARCELS.pack(destinations, flagged_keys, entry_ids)


def _count_sets_per_key(parcels: pa.Table) -> pa.Table:
    flagged_keys, entry_ids = _KEY_PARCELS.unpack(parcels)
    flagged_keys, entry_ids, _ = _unique_rows_with_counts(flagged_keys, entry_ids)
    starts = arrays.find_run_starts(flagged_keys | 1)
    counts = np.diff(starts, append=len(flagged_keys))
    # A key flagged as hot in any slice is treated as hot for every set that contains it.
    is_hot = np.repeat(flagged_keys[starts + counts - 1] & 1 == 1, counts)
    frequencies = np.where(is_hot, _CROWDED_HOLDERS, np.repeat(counts, counts)).astype(
        np.int32
    )
    bucket_ids = np.where(
        is_hot, flagged_keys | 1, np.repeat(entry_ids[starts], counts)
    )
    is_shared = frequencies > 1
    columns = _unique_rows_with_counts(
        entry_ids[is_shared], frequencies[is_shared], bucket_ids[is_shared]
    )
    return pa.table(columns, ["ticket", "holders", "meeting", "num_keys"])


def _unique_rows_with_counts(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort and deduplicate the rows, and return their columns followed by each row's count."""
    order = np.lexsort(columns[::-1])
    starts = arrays.find_run_starts(*[column[order] for column in columns])
    counts = np.diff(starts, append=len(order)).astype(np.int32)
    return [*[column[order[starts]] for column in columns], counts]
