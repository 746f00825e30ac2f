"""Row positions, ranks and exact quantiles for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.workspace import checkpoint_dataframe


def with_row_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    copies: str | None = None,
) -> DataFrame:
    """Add ``rows_before``, the zero-based position within the sorted group, and ``rows_in_group``.

    A window function would sort each group in a single task. Instead, the data is split into
    evenly sized range partitions, and rows are numbered within their partition and offset by the
    group's row count in earlier partitions. ``copies`` names an optional frequency weight column
    giving the number of rows that each row represents.
    """
    # The source partition id breaks ties, so long runs of equal rows are also split across
    # partitions. A segment (`_piece`) is the part of one group within one range partition.
    partitioned = checkpoint_dataframe(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            F.struct(*keys, F.spark_partition_id().alias("_range")).alias("_piece"),
            F.monotonically_increasing_id().alias("_line"),
        )
    )
    segments = partitioned.groupBy("_piece").agg(
        F.sum(copies or F.lit(1)).alias("_size"), F.min("_line").alias("_first_line")
    )
    group_window = Window.partitionBy(*[f"_piece.{key}" for key in keys])
    offsets = segments.select(
        "_piece",
        "_first_line",
        (
            F.sum("_size").over(group_window.orderBy("_piece._range")) - F.col("_size")
        ).alias("_offset"),
        F.sum("_size").over(group_window).alias("rows_in_group"),
    )
    if copies is None:
        with_offsets = join_lookup(partitioned, offsets, ["_piece"], "inner")
        local_position = F.col("_line") - F.col("_first_line")
    else:
        # The running sum already requires a shuffle on `_piece`, which a plain join can share.
        with_offsets = partitioned.join(offsets, "_piece")
        local_position = F.sum(copies).over(
            Window.partitionBy("_piece").orderBy("_line")
        ) - F.col(copies)
    return with_offsets.select(
        *df.columns,
        (F.col("_offset") + local_position).alias("rows_before"),
        "rows_in_group",
    )


def quantile(column: str, share: float) -> Column:
    """Build an exact quantile aggregate for :func:`with_row_position` rows ordered by ``column``.

    Interpolates linearly at position ``share * (n - 1)``: definition 7 of Hyndman and Fan (1996),
    the default in R and NumPy.
    """
    position = f"{float(share)}D * (rows_in_group - 1)"
    lower_value = f"max({column}) FILTER (WHERE rows_before <= floor({position}))"
    upper_value = f"max({column}) FILTER (WHERE rows_before <= ceil({position}))"
    return F.expr(
        f"{lower_value} + max({position} % 1) * ({upper_value} - {lower_value})"
    )


def with_count_rank(counts: DataFrame, column: str) -> DataFrame:
    """Add ``count_rank``: 1 plus the number of groups with a larger count in ``column``.

    Only the distinct counts are ranked and broadcast. Counts that sum to n have fewer than
    sqrt(2n) distinct values, regardless of the number of groups.
    """
    preceding_window = Window.orderBy(F.desc(column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("_groups").over(preceding_window), F.lit(0)) + 1
    frequencies = counts.groupBy(column).agg(F.count("*").alias("_groups"))
    ranks = frequencies.select(column, rank.cast("int").alias("count_rank"))
    return counts.join(F.broadcast(ranks), column).select(*counts.columns, "count_rank")
