"""Tests that shard assignment is a reproducible permutation, independent of input partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.sharding import (
    Permutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm import corpus


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16, 17, 1001])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = Permutation(size, seed=5)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.permuted(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.restored(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_supports_sizes_beyond_32_bits(spark):
    size = 10**11 + 3
    permutation = Permutation(size)
    permuted_df = spark.range(size - 50, size).withColumn(
        "position", permutation.permuted(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.restored(F.col("position"))
    ).collect()
    assert all(0 <= row.position < size and row.back == row.id for row in rows)


def test_positions_are_uncorrelated_with_ids_neighbours_and_other_seeds(spark):
    position_cols = [Permutation(5000, seed).permuted(F.col("id")) for seed in (0, 1)]
    ids, seed0_positions, seed1_positions = np.array(
        spark.range(5000).select("id", *position_cols).collect()
    ).T
    for x, y in [
        (ids, seed0_positions),
        (seed0_positions[1:], seed0_positions[:-1]),
        (seed0_positions, seed1_positions),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.05


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, many_tasks
):
    df = spark.range(1003).selectExpr("id * id - 500 AS doc_id")
    sharded_df = assign_shards(df.repartition(7), 24)
    rows = sorted(sharded_df.collect())
    assert rows == sorted(
        assign_shards(df.orderBy(F.desc("doc_id")).coalesce(1), 24).collect()
    )
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(1003))
    assert [row.row_number for row in rows] == list(range(1003))

    computed_row_number = row_number_at(
        F.col("shard"), F.col("slot"), 24, Permutation(1003)
    )
    assert sharded_df.filter(computed_row_number != F.col("row_number")).isEmpty()


def test_null_and_duplicate_keys_get_distinct_slots(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (1, "c"),
        (1, None),
        (2, "x" * 2_000_000),
    ]
    assignments = [
        Counter(
            assign_shards(
                spark.createDataFrame(input_rows, "doc_id long, text string"), 4
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert assignments[0] == assignments[1]
    assert sorted(row.slot * 4 + row.shard for row in assignments[0]) == list(range(6))


def test_handles_empty_input_and_conflicting_columns(spark):
    assert assign_shards(corpus.documents(spark, []), 3).isEmpty()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, ["a", "b"]))
    corpus.assert_preserves_conflicting_columns(
        assign_shards(docs, 3), replaced=["shard", "slot"]
    )


def test_written_shards_are_sorted_by_slot(spark, many_tasks, tmp_path):
    sharded_df = assign_shards(spark.range(300).toDF("doc_id"), 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(150)]


def test_manifest_contains_sizes_and_checksums(spark, tmp_path):
    corpus.documents(spark, corpus.EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = corpus.collect_by_id(jobs.shard_documents(spark, str(tmp_path)))
    for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS):
        text_bytes = (text or "").encode()
        row = rows_by_id[doc_id]
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert (row.law, row.slot, row.grown_shard) == ("rows", 0, None)


def test_manifest_is_computed_from_sharded_output(spark, tmp_path, monkeypatch):
    # Simulate data corruption during sharding by appending a character to every text.
    def assign_shards_with_corruption(df, num_shards):
        return assign_shards(df, num_shards).withColumn("text", F.expr("text || '!'"))

    monkeypatch.setattr(jobs.sharding, "assign_shards", assign_shards_with_corruption)
    corpus.documents(spark, ["abc"]).write.parquet(str(tmp_path / "documents.parquet"))
    [row] = jobs.shard_documents(spark, str(tmp_path)).collect()
    assert (row.size, row.text_crc32) == (12, zlib.crc32(b"abc!"))
