"""Partition sizing based on the number of rows each task holds in memory."""

import math

from pyspark.sql import SparkSession

from skyledger.operators.joins import get_shuffle_partitions


def compute_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return the partition count for ``num_rows``, at least the session's shuffle partitions.

    Adaptive query execution coalesces small partitions, but never splits a large one before a
    window.
    """
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / rows_per_task))
