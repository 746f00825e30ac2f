"""Single-pass estimates over the whole archive, using mergeable sketches of bounded size.

Spark keeps the sketches of only about a hundred groups per task in a hash table, then falls back
to sort-based aggregation. To avoid that, the yearly sketches are grouped by year alone, with one
column per element, and unpivoted afterwards.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.columns import filter_elements, with_year
from skyledger.schemas import CORE_ELEMENTS

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}

_NUM_MERGE_GROUPS = 512


def estimate_distinct_stations(daily: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate distinct stations and station-days per core element and year.

    HyperLogLog has a standard error of about 1 % at 13 bits. Rows with a null year are totals over
    all years. They are merged from the yearly sketches and need no second pass.
    """
    readings = daily.filter("station_id IS NOT NULL").withColumns(
        {
            "station": F.xxhash64("station_id"),
            "station_day": F.xxhash64("station_id", "date"),
        }
    )
    partial_sketches = _aggregate_by_element_and_year(
        readings,
        {
            "num_rows": "count(*)",
            "stations": f"hll_sketch_agg(station, {precision_bits})",
            "station_days": f"hll_sketch_agg(station_day, {precision_bits})",
        },
    )
    return (
        partial_sketches.filter("num_rows > 0")
        .groupingSets([["element", "year"], ["element"]], "element", "year")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("est_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("station_days")).alias(
                "est_station_days"
            ),
        )
    )


def estimate_element_quantiles(daily: DataFrame, sketch_size: int = 4000) -> DataFrame:
    """Estimate the :data:`QUANTILES` of raw readings per core element and year with KLL sketches.

    Count, minimum and maximum are exact, as are the quantiles of up to ``sketch_size`` values.
    Beyond that, the normalized rank error is below about ``3 / sketch_size``.
    """
    partial_sketches = _aggregate_by_element_and_year(
        daily.filter("element_value IS NOT NULL"),
        {
            "num_values": "count(*)",
            "min_value": "min(element_value)",
            "sketch": f"kll_sketch_agg_double(element_value, {sketch_size})",
            "max_value": "max(element_value)",
        },
    )
    merge_expr = f"kll_merge_agg_double(sketch, {sketch_size})"
    estimates = [
        F.expr(
            f"kll_sketch_get_quantile_double({merge_expr}, {probability}D) AS {name}"
        )
        for name, probability in QUANTILES.items()
    ]
    return (
        partial_sketches.filter("num_values > 0")
        .groupBy("element", "year")
        .agg(
            F.sum("num_values").alias("num_values"),
            F.min("min_value").alias("min_value"),
            *estimates,
            F.max("max_value").alias("max_value"),
        )
    )


def estimate_frequent_stations(
    daily: DataFrame, min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the stations with at least ``min_share`` of all rows, using a frequent-items sketch.

    ``est_rows`` is accurate to within ``error * total_rows``. There are no false negatives, and
    any false positive has a share of at least ``min_share - 2 * error``.
    """
    # The sketch's count error is below 3.5 * total_rows / num_counters.
    num_counters = math.ceil(3.5 / error)
    max_stations = math.ceil(1 / (min_share - 2 * error))
    partial_sketches = (
        daily.filter("station_id IS NOT NULL")
        .groupBy(_merge_group_id())
        .agg(
            F.expr(f"approx_top_k_accumulate(station_id, {num_counters}) AS sketch"),
            F.expr("count(*) AS num_rows"),
        )
    )
    # Spark fails to combine zero sketches. Grouping by a constant yields no rows for empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.expr("sum(num_rows) AS total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_stations}))", "total_rows"
        )
        .toDF("station_id", "est_rows", "total_rows")
        .filter(F.col("est_rows") >= (min_share - error) * F.col("total_rows"))
    )


def _merge_group_id() -> Column:
    """Return the grouping key for a two-stage merge, so no single task merges every sketch."""
    return F.spark_partition_id() % _NUM_MERGE_GROUPS


def _aggregate_by_element_and_year(
    daily: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute the named SQL aggregates per merge group, valid year and core element.

    Every core element gets a row, even if the group has no readings for it.
    """

    def build_element_struct(element: str) -> str:
        filter_clause = f"FILTER (WHERE element = '{element}')"
        fields = [
            f"{aggregate} {filter_clause} AS {name}"
            for name, aggregate in aggregates.items()
        ]
        return f"struct('{element}' AS element, {', '.join(fields)})"

    return (
        with_year(filter_elements(daily))
        .filter("year IS NOT NULL")
        .groupBy("year", _merge_group_id())
        .agg(
            F.expr(
                f"array({', '.join(map(build_element_struct, CORE_ELEMENTS))}) AS elements"
            )
        )
        .select("year", F.inline("elements"))
    )
