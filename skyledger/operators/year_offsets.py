"""Estimate a global temperature series that is not biased by stations opening and closing.

A simple yearly mean shifts when a hot or cold station is added. Each monthly mean is therefore
modelled as a baseline for its station and calendar month plus an offset for its year (a two-way
fixed effects model), fitted by least squares.

There is one baseline per station and month, far too many to solve for directly. They are
eliminated instead: at the optimum, each baseline is the mean of its series after subtracting the
offsets. That leaves one normal equation per year. Spark aggregates their coefficients over the
whole archive, and only this system, with one row and column per year, is solved on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint_dataframe


def estimate_year_offsets(monthly: DataFrame) -> DataFrame:
    """Estimate ``year_offset`` relative to the latest year, for each year connected to it.

    Two years are connected if a station has data for the same calendar month in both, or
    transitively through other years.
    """
    series_window = Window.partitionBy("station_id", "month")
    anomalies = monthly.select(
        "year",
        F.sort_array(F.collect_list("year").over(series_window)).alias("years"),
        (F.col("mean_temp") - F.avg("mean_temp").over(series_window)).alias(
            "departure"
        ),
    )
    # Series that cover the same years share coefficients, so aggregate them before the explode.
    coverage_groups = checkpoint_dataframe(
        anomalies.groupBy("year", "years").agg(
            F.count("*").alias("months"), F.sum("departure").alias("departure")
        )
    )
    yearly_totals = coverage_groups.groupBy("year").agg(
        F.sum("months").alias("num_months"), F.sum("departure").alias("departure")
    )
    overlaps = (
        coverage_groups.selectExpr(
            "year", "months / size(years) AS weight", "explode(years) AS other"
        )
        .groupBy("year", "other")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("year")
        .agg(
            F.expr("map_from_entries(collect_list(struct(other, weight))) AS overlaps")
        )
    )
    equations = {
        row.year: row for row in yearly_totals.join(overlaps, "year").collect()
    }
    years = _find_years_connected_to_latest(equations)
    offsets = F.map_from_arrays(
        F.lit(np.array(years, dtype=np.int32)), F.lit(_solve_offsets(equations, years))
    )
    return yearly_totals.select(
        "year", "num_months", F.try_element_at(offsets, "year").alias("year_offset")
    ).filter("year_offset IS NOT NULL")


def _find_years_connected_to_latest(equations: dict[int, Row]) -> list[int]:
    visited, frontier = set(), set(sorted(equations)[-1:])
    while frontier:
        visited |= frontier
        frontier = {
            other for year in frontier for other in equations[year].overlaps
        } - visited
    return sorted(visited)


def _solve_offsets(equations: dict[int, Row], years: list[int]) -> np.ndarray:
    """Solve for the offsets of the sorted, connected ``years``, with the last fixed at 0."""
    free_years = years[:-1]
    offsets = np.zeros(len(years))
    if free_years:
        rows = [equations[year] for year in free_years]
        overlap_matrix = np.array(
            [[row.overlaps.get(other, 0.0) for other in free_years] for row in rows]
        )
        coefficients = np.diag([row.num_months for row in rows]) - overlap_matrix
        offsets[:-1] = np.linalg.solve(coefficients, [row.departure for row in rows])
    return offsets
