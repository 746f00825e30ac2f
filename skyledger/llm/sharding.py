"""Deterministically shuffle a table into shards using a Feistel permutation of its row numbers.

Row ``n`` of the sorted table moves to position ``permuted(n)``, and positions are assigned to
shards round-robin. The mapping and its inverse depend only on the seed and the row count, so a data
loader can compute the row for any slot without an index. The permutation is the generalised Feistel
cipher with cycle walking of Black and Rogaway (2002).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import pack_row, unpack_row
from skyledger.operators.ranking import with_row_position

FEISTEL_STEPS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``, implemented as column expressions."""

    size: int
    seed: int = 0

    def permuted(self, number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(number, direction=1)

    def restored(self, position: Column) -> Column:
        """Map a shuffled position back to its original row number."""
        return self._walk(position, direction=-1)

    @property
    def _sides(self) -> tuple[int, int]:
        """Height and width of a near-square grid of ``size`` cells plus under one row of padding."""
        width = math.isqrt(self.size) + 1
        return max(1, -(-self.size // width)), width

    def _feistel(self, index: Column, direction: int) -> Column:
        """Apply the Feistel rounds, alternately shifting each coordinate by a hash of the other."""
        height, width = self._sides

        def apply_round(cell: Column, round_index: Column) -> Column:
            def shift(coordinate: Column, other: Column, modulus: int) -> Column:
                round_hash = F.xxhash64(
                    F.lit(self.seed).cast("long"), round_index, other
                )
                return F.pmod(
                    coordinate + direction * F.pmod(round_hash, modulus), modulus
                )

            row = F.call_function("div", cell, F.lit(width))
            col = cell % width
            return F.when(
                round_index % 2 == 0, shift(row, col, height) * width + col
            ).otherwise(row * width + shift(col, row, width))

        return F.aggregate(
            F.lit([*range(FEISTEL_STEPS)][::direction]), index.cast("long"), apply_round
        )

    def _walk(self, index: Column, direction: int) -> Column:
        """Reapply the cipher until the result is within ``range(size)`` (cycle walking).

        Each padding cell is visited at most once, so their count bounds the extra iterations. Only
        the few rows whose first result is a padding cell incur that cost.
        """
        num_padding_cells = math.prod(self._sides) - self.size
        first_result = self._feistel(index, direction)
        cycle_walked = F.aggregate(
            F.array_repeat(F.lit(False), num_padding_cells),
            first_result,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(
                self._feistel(acc, direction)
            ),
        )
        return F.when(first_result < self.size, first_result).otherwise(cycle_walked)


def assign_shards(
    rows: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (the row's position within its shard).

    All three are zero-based and contiguous, and shard sizes differ by at most one row. The result
    depends only on the data and the seed, not on the physical layout. Row numbers are ordered by
    ``key``, nulls first, with ties broken by a content hash. Duplicate rows each get their own
    slot. Empty input gives empty output.

    Uses a single shuffle, range-partitioned by ``key``, so no task processes an entire shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    content_hash = F.xxhash64(F.to_json(F.struct("*")))
    numbered = with_row_position(
        pack_row(rows, key=F.col(key), content=content_hash), [], ["key", "content"]
    )
    first_row = numbered.select("rows_in_group").first()
    permutation = Permutation(first_row.rows_in_group if first_row else 0, seed)
    return unpack_row(
        numbered.withColumn("position", permutation.permuted(F.col("rows_before"))),
        row_number=F.col("rows_before"),
        shard=(F.col("position") % num_shards).cast("int"),
        slot=F.expr(f"position div {num_shards}"),
    )


def row_number_at(
    shard: Column, slot: Column, num_shards: int, permutation: Permutation
) -> Column:
    """Return the row number that :func:`assign_shards` maps to a slot, without reading the data."""
    return permutation.restored(slot * num_shards + shard)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order.

    Each shard is written by multiple tasks, each covering a slot range. Fails if the path exists.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
