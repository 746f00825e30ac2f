"""Tiled comparison of the sets in a size band, using bitmap signatures as a prefilter.

Each candidate group is split into blocks of bounded size, and a tile is a pair of blocks. Every
shingle flips one bit in its set's bitmap. The Hamming distance between two bitmaps is at most the
size of the sets' symmetric difference, so a popcount gives an upper bound on the overlap (Sandes,
Teodoro and Melo, 2020). Exact intersections are computed only for pairs that pass this filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.arrays import list_sums, find_sorted_indices
from skyledger.llm.similarity.shingles import (
    ShingleSets,
    SimilarityConfig,
    build_shingle_sets,
)

BITS_PER_SHINGLE = 4


def find_similar_pairs(
    members: DataFrame, partner_blocks_sql: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's similar pairs: ``doc_id1`` < ``doc_id2``, ``overlap`` and ``union_size``.

    ``members`` needs the columns ``neighbourhood``, ``block``, ``doc_id`` and ``text``.
    ``partner_blocks_sql`` is a SQL expression for the array of blocks to pair with a member's block.
    """

    def compare_tile(key: tuple, rows: pa.Table) -> pa.Table:
        tile = Tile(key, rows, similarity)
        doc_ids = tile.column("doc_id")
        sizes = tile.sets.sizes
        pairs = [np.zeros((4, 0), np.int64)]
        for row, candidates in tile.pairings():
            matches, overlaps = tile.partners(row, candidates)
            ordered_ids = np.minimum(doc_ids[row], doc_ids[matches]), np.maximum(
                doc_ids[row], doc_ids[matches]
            )
            pairs.append(
                np.stack(
                    [*ordered_ids, overlaps, sizes[row] + sizes[matches] - overlaps]
                )
            )
        return pa.table(
            list(np.hstack(pairs)), ["doc_id1", "doc_id2", "overlap", "union_size"]
        )

    schema = "doc_id1 long, doc_id2 long, overlap long, union_size long"
    return _group_by_tile(members, partner_blocks_sql, "doc_id").applyInArrow(
        compare_tile, schema
    )


def find_class_merges(
    members: DataFrame, partner_blocks_sql: str, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``class_id`` to the smallest one connected to it within a tile (``merged_id``).

    Unchanged IDs are omitted. Works like :func:`find_similar_pairs`, but members have a cluster ID
    (``class_id``), and pairs already known to be in the same cluster are skipped. A near-duplicate
    group therefore costs one comparison per member.
    """

    def compare_tile(key: tuple, rows: pa.Table) -> pa.Table:
        tile = Tile(key, rows, similarity)
        original_ids = tile.column("class_id")
        merged_ids = original_ids.copy()
        for row, candidates in tile.pairings():
            matches, _ = tile.partners(
                row, candidates[merged_ids[candidates] != merged_ids[row]]
            )
            if len(matches):
                ids_to_merge = merged_ids[np.append(matches, row)]
                merged_ids[np.isin(merged_ids, ids_to_merge)] = ids_to_merge.min()
        is_changed = original_ids != merged_ids
        return pa.table(
            {"class_id": original_ids[is_changed], "merged_id": merged_ids[is_changed]}
        )

    schema = "class_id long, merged_id long"
    return _group_by_tile(members, partner_blocks_sql, "class_id").applyInArrow(
        compare_tile, schema
    )


def build_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, sized for the largest set."""
    num_words = int(sets.sizes.max()) * BITS_PER_SHINGLE // 64 + 1
    bit_indices = (sets.hashes & 0xFFFFFFFF) * (64 * num_words) >> 32
    bitmaps = np.zeros(len(sets.sizes) * num_words, np.uint64)
    row_offsets = np.repeat(np.arange(0, len(bitmaps), num_words), sets.sizes)
    np.bitwise_xor.at(
        bitmaps,
        row_offsets + (bit_indices >> 6).astype(np.int64),
        1 << (bit_indices & 63),
    )
    return bitmaps.reshape(-1, num_words)


class Tile:
    """Shingle sets and bitmaps for a pair of blocks, or for one block paired with itself."""

    def __init__(self, key: tuple, rows: pa.Table, similarity: SimilarityConfig):
        _, self.first_block, self.second_block = (part.as_py() for part in key)
        self.rows = rows
        self.similarity = similarity
        self.sets = build_shingle_sets(rows["text"].combine_chunks(), similarity.words)
        self.bitmaps = build_bitmaps(self.sets)

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def pairings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index in the first block with the row indices to compare it against."""
        blocks = self.column("block")
        candidates = np.flatnonzero(blocks == self.second_block)
        for position, row in enumerate(np.flatnonzero(blocks == self.first_block)):
            yield row, (
                candidates[position + 1 :]
                if self.first_block == self.second_block
                else candidates
            )

    def partners(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that match ``row``, and the size of each intersection."""
        if not len(candidates):
            return candidates, candidates
        size = self.sets.sizes[row]
        sizes = self.sets.sizes[candidates]
        min_overlaps = self.similarity.least_overlap(size, sizes)
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[row]
        ).sum(1, dtype=np.int64)
        passes_filter = (
            np.minimum((size + sizes - hamming_distances) // 2, np.minimum(size, sizes))
            >= min_overlaps
        )
        candidates = candidates[passes_filter]
        min_overlaps = min_overlaps[passes_filter]

        candidate_sets = self.sets.take(candidates)
        is_shared = find_sorted_indices(self.sets.one(row), candidate_sets.hashes) >= 0
        overlaps = list_sums(is_shared, candidate_sets.offsets)
        return candidates[overlaps >= min_overlaps], overlaps[overlaps >= min_overlaps]


def _group_by_tile(
    members: DataFrame, partner_blocks_sql: str, id_col: str
) -> GroupedData:
    return (
        members.withColumn("partner", F.explode(F.expr(partner_blocks_sql)))
        .selectExpr(
            "neighbourhood",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
            "block",
            id_col,
            "text",
        )
        .groupBy("neighbourhood", "first_block", "second_block")
    )
