"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Candidates are hash-partitioned into shards and queries into blocks, and each (block, shard) pair is
processed by a task of bounded size. The task builds an inverted index of the shard and returns each
query's top rows; a window function merges the per-shard results. Nothing is broadcast or collected.

Vectors have integer weights, so scores and ties are exact. Sparse vectors, such as term impacts,
benefit most from the pruning.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import from_list_array, find_sorted_indices
from skyledger.llm.tasks import ship_package_to_executors

# The initial threshold is seeded from the top rows after scoring this fraction of the query terms.
_MAX_PRESCORED_FRACTION = 0.25
_PRESCORED_PER_RESULT = 4


def quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int = 1024
) -> DataFrame:
    """Quantise dense vectors for :func:`top_k`: term ``i`` has weight ``floor(scale * vector[i])``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    return df.filter(is_finite).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda _, i: i).alias("terms"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    rows_per_shard: int = 8192,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Both inputs need a long ``id`` and two equal-length arrays: distinct integer ``terms`` and their
    integer ``weights``, which may be negative. Missing terms have weight 0, so vectors may differ
    in length and an empty vector scores 0. Ties are broken by the smaller ID. If there are fewer
    than ``k`` candidates, all are returned. If either input is empty, so is the result.

    Rows containing any null or with mismatched array lengths are dropped. Each ID must identify a
    single vector, and duplicate rows are counted once. Scores that overflow 64 bits are clamped to
    the long range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_shards = max(1, math.ceil(candidates.count() / rows_per_shard))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    ship_package_to_executors(queries.sparkSession)
    hits = (
        _replicate_to_tiles(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            _replicate_to_tiles(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search_tile, "query_id long, id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


class InvertedIndex:
    """Posting lists for one shard, mapping each term to the rows containing it and its weights."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        self.size = len(offsets) - 1
        is_nonzero = weights != 0
        rows = np.repeat(np.arange(self.size), np.diff(offsets))[is_nonzero]
        self.terms, term_ids = np.unique(terms[is_nonzero], return_inverse=True)
        order = np.argsort(term_ids, kind="stable")
        self.rows = rows[order]
        self.weights = weights[is_nonzero][order]
        self.keys = term_ids[order] * self.size + self.rows
        self.starts = np.searchsorted(term_ids[order], np.arange(len(self.terms) + 1))
        self.highest = np.maximum.reduceat(self.weights, self.starts[:-1])
        self.lowest = np.minimum.reduceat(self.weights, self.starts[:-1])

    def best(
        self, terms: np.ndarray, query_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows for a query and their scores, breaking ties by row order."""
        k = min(k, self.size)
        term_ids, query_weights, suffix_bounds = self._by_bound(terms, query_weights)
        scores = np.zeros(self.size, self.weights.dtype)

        num_prescored = math.ceil(len(term_ids) * _MAX_PRESCORED_FRACTION)
        self._traverse(scores, term_ids[:num_prescored], query_weights[:num_prescored])
        num_seed_rows = min(self.size, k * _PRESCORED_PER_RESULT)
        seed_rows = np.sort(np.argpartition(scores, -num_seed_rows)[-num_seed_rows:])
        remaining_scores = query_weights[num_prescored:] @ self._probe(
            term_ids[num_prescored:, None], seed_rows
        )
        threshold = np.sort(scores[seed_rows] + remaining_scores)[-k]

        # A row with none of the essential terms cannot reach the threshold.
        num_essential = max(
            num_prescored, np.count_nonzero(suffix_bounds[:-1] >= threshold)
        )
        self._traverse(
            scores,
            term_ids[num_prescored:num_essential],
            query_weights[num_prescored:num_essential],
        )
        rows = np.arange(self.size)
        for i in range(num_essential, len(term_ids) + 1):
            competitive = np.flatnonzero(scores >= threshold - suffix_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive]
            if i < len(term_ids):
                scores += query_weights[i] * self._probe(term_ids[i], rows)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return matching term IDs and weights by descending score bound, and each suffix's bound."""
        term_ids = find_sorted_indices(self.terms, terms)
        contributes = (term_ids >= 0) & (query_weights != 0)
        term_ids = term_ids[contributes]
        query_weights = query_weights[contributes]
        bounds = np.maximum(
            query_weights * self.highest[term_ids],
            query_weights * self.lowest[term_ids],
        ).clip(0)
        order = np.argsort(bounds)
        suffix_bounds = np.append(np.cumsum(bounds[order])[::-1], 0)
        return term_ids[order[::-1]], query_weights[order[::-1]], suffix_bounds

    def _traverse(
        self, scores: np.ndarray, term_ids: np.ndarray, query_weights: np.ndarray
    ) -> None:
        for start, end, query_weight in zip(
            self.starts[term_ids], self.starts[term_ids + 1], query_weights
        ):
            np.add.at(
                scores, self.rows[start:end], query_weight * self.weights[start:end]
            )

    def _probe(self, term_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        positions = find_sorted_indices(self.keys, term_ids * self.size + rows)
        return np.where(positions >= 0, self.weights[positions], 0)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(id) AS id", "terms", "CAST(weights AS array<long>) AS weights"
        )
        .filter("id IS NOT NULL AND size(terms) = size(weights)")
        .filter(F.forall(F.concat("terms", "weights"), F.isnotnull))
    )


def _replicate_to_tiles(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition vectors along one axis of the task grid and replicate them along the other."""
    return (
        vectors.distinct()
        .withColumn(partition_col, F.pmod(F.hash("id"), num_partitions))
        .withColumn(replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))"))
        .groupBy("block", "shard")
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.zeros((0, 3), np.int64)]
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        (terms, offsets), (weights, _) = from_list_array(
            shard["terms"]
        ), from_list_array(shard["weights"])
        (query_terms, query_offsets), (query_weights, _) = from_list_array(
            block["terms"]
        ), from_list_array(block["weights"])
        if (
            _max_abs_weight(weights)
            * _max_abs_weight(query_weights)
            * np.diff(query_offsets).max()
            >= 2.0**62
        ):
            weights = weights.astype(object)
            query_weights = query_weights.astype(object)
        index = InvertedIndex(terms, weights, offsets)
        for query_id, start, end in zip(
            block["id"].to_numpy(), query_offsets, query_offsets[1:]
        ):
            rows, scores = index.best(
                query_terms[start:end], query_weights[start:end], k + skip_own_id
            )
            scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
            query_hits = np.column_stack(
                [np.full(len(rows), query_id), ids[rows], scores]
            )
            hits.append(
                query_hits[ids[rows] != query_id][:k] if skip_own_id else query_hits
            )
    return pa.table(list(np.concatenate(hits).T), ["query_id", "id", "score"])


def _max_abs_weight(weights: np.ndarray) -> float:
    return np.abs(weights.astype(float)).max(initial=0)
