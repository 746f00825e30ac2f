"""Descriptive statistics and IQR-based outlier removal for any numeric column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import quantile, with_row_position
from skyledger.workspace import measured_snapshot, checkpoint_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_TRIMMING_REPORT_SCHEMA = (
    "array<struct<round_number int, num_values bigint, mean_value double, q1 double, q3 double,"
    " upper_fence double, num_removed bigint>>"
)


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count and column count."""
    return df.agg(
        F.count("*").alias("num_rows"), F.lit(len(df.columns)).alias("num_columns")
    )


def get_first_rows(
    df: DataFrame, n: int = 500, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows, ascending with nulls last, or any ``n`` without ``order_by``."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_last(name) for name in order_by])
    return df.limit(n)


def describe_column(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return count, mean, sample standard deviation, minimum and maximum as numeric columns."""
    return df.groupBy(*group_by).agg(*_summary_aggregates(column))


def describe_with_quartiles(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    k: float = 1.0,
    few_values: bool = False,
) -> DataFrame:
    """Extend :func:`describe_column` with exact quartiles, the IQR and the fence ``q3 + k * iqr``.

    Set ``few_values`` for a table of bounded size, such as one row per country and year. Each
    group is then aggregated in memory, which avoids a distributed sort.
    """
    values = df.select(*group_by, column).filter(F.col(column).isNotNull())
    if not few_values:
        values = with_row_position(values, group_by, [column])
    quantile_func = F.percentile if few_values else quantile
    quartiles = [
        quantile_func(column, probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    summary = values.groupBy(*group_by).agg(*_summary_aggregates(column), *quartiles)
    return summary.select(
        *group_by,
        *(
            "num_values",
            "mean_value",
            "stddev_value",
            "min_value",
            *QUARTILES,
            "max_value",
        ),
        F.expr("q3 - q1 AS iqr"),
        upper_fence(k),
    )


def upper_fence(k: float = 1.0) -> Column:
    """Return the upper outlier bound ``q3 + k * (q3 - q1)`` from the ``q1`` and ``q3`` columns."""
    return F.expr(f"q3 + {float(k)}D * (q3 - q1) AS upper_fence")


def compute_iqr_upper_fence(
    df: DataFrame, column: str, k: float = 1.0, few_values: bool = False
) -> DataFrame:
    """Return one row with the first and third quartiles, the IQR and the upper fence."""
    summary = describe_with_quartiles(df, column, k=k, few_values=few_values)
    return summary.select("q1", "q3", "iqr", "upper_fence")


def trim_outliers(
    df: DataFrame, column: str, lower: float = 0, upper: float | None = None
) -> DataFrame:
    """Keep the rows strictly between the bounds. ``upper`` defaults to the column's upper fence."""
    if upper is None:
        upper = compute_iqr_upper_fence(df, column).first().upper_fence
    return df.filter((F.col(column) > lower) & (F.col(column) < F.lit(upper)))


def compute_histogram(df: DataFrame, column: str, bins: int = 15) -> DataFrame:
    """Count the values in equal-width bins between the minimum and the maximum.

    Bins are numbered from 1 and include their lower edge; the last includes both edges. Empty bins
    are included. A constant column produces one bin, and a column with no values produces none.
    """
    values, metrics = measured_snapshot(
        df.select(F.col(column).cast("double").alias("value")).dropna(),
        low=F.min("value"),
        high=F.max("value"),
        mean=F.avg("value"),
    )
    if metrics["low"] == metrics["high"]:
        bins = 0 if metrics["low"] is None else 1
    low, high, mean = (
        F.lit(metrics[name]).cast("double") for name in ("low", "high", "mean")
    )
    bin_id, value = F.col("id"), F.col("value")

    def upper_edge(bin_number: Column) -> Column:
        return F.when(bin_number == bins, high).otherwise(
            low + (high - low) * bin_number / bins
        )

    # width_bucket rounds differently from upper_edge, so it can be off by one near an edge. It also
    # puts the maximum in an overflow bucket, and returns null when the range is zero.
    bucket = F.width_bucket(value, low, high, bins)
    correction = (value >= upper_edge(bucket)).cast("int") - (
        value < upper_edge(bucket - 1)
    ).cast("int")
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1)
    return (
        values.withColumn("id", F.least(bucket + correction, F.lit(bins)))
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count("value").alias("num_values"))
        .select(
            bin_id.cast("int").alias("bin"),
            upper_edge(bin_id - 1).alias("bin_lower"),
            upper_edge(bin_id).alias("bin_upper"),
            "num_values",
            mean.alias("mean_value"),
        )
    )


def trim_outliers_iteratively(
    df: DataFrame, column: str, k: float = 1.0, few_values: bool = False
) -> DataFrame:
    """Drop the values above the upper fence, recompute it, and repeat until none are dropped.

    Returns one row per iteration with the statistics of its input. Each iteration computes one
    :func:`describe_with_quartiles` summary; see that function for ``few_values``.
    """
    values = checkpoint_dataframe(df.select(F.col(column).alias("value")))
    summary = describe_with_quartiles(
        values, "value", k=k, few_values=few_values
    ).first()
    iterations = []
    while summary.num_values:
        input_summary = summary
        if input_summary.max_value > input_summary.upper_fence:
            inliers = values.filter(F.col("value") <= input_summary.upper_fence)
            summary = describe_with_quartiles(
                inliers, "value", k=k, few_values=few_values
            ).first()
        num_removed = input_summary.num_values - summary.num_values
        input_stats = [
            input_summary[name] for name in ("num_values", "mean_value", "q1", "q3")
        ]
        report_row = (
            len(iterations) + 1,
            *input_stats,
            input_summary.upper_fence,
            num_removed,
        )
        iterations.append(F.struct(*map(F.lit, report_row)))
        if not num_removed:
            break
    return df.sparkSession.tvf.inline(
        F.array(*iterations).cast(_TRIMMING_REPORT_SCHEMA)
    )


def _summary_aggregates(column: str) -> list[Column]:
    return [
        F.count(column).alias("num_values"),
        F.avg(column).alias("mean_value"),
        F.stddev_samp(column).alias("stddev_value"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    ]
