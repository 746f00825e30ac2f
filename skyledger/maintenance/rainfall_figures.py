"""Stored rainfall statistics per year and country, with incremental refresh."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import extract_year
from skyledger.operators.changes import apply_updates, get_latest_updates
from skyledger.operators.columns import filter_elements, with_year
from skyledger.operators.rainfall import compute_yearly_country_rainfall
from skyledger.schemas import OBSERVATION_KEY
from skyledger.sources.stored_table import StoredTable, checkpoint_with_affected_years
from skyledger.sources.tables import rebalance_by
from skyledger.workspace import checkpoint_dataframe


def rainfall_stats_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of precipitation count, total and mean per year and country."""
    schema = "year int, country_code string, num_values bigint, total_rain double, avg_rain double"
    return StoredTable(spark, path, schema, by_year=True)


def rebuild_rainfall_stats(
    stats_table: StoredTable, daily: DataFrame, stations: DataFrame
) -> None:
    """Recompute all years and overwrite the table."""
    stats_table.replace(
        rebalance_by(compute_yearly_country_rainfall(daily, stations), "year")
    )


def refresh_rainfall_stats(
    stats_table: StoredTable, daily: DataFrame, updates: DataFrame, stations: DataFrame
) -> None:
    """Recompute the years affected by the change feed, using ``daily`` with the feed applied.

    ``updates`` must contain every update not yet reflected in ``daily``. Years are recomputed in
    full rather than adjusted by deltas, and only changed partitions are overwritten, so a rerun
    writes nothing.
    """
    latest, years = checkpoint_with_affected_years(
        with_year(get_latest_updates(_filter_precipitation(updates)))
    )
    if not years:
        return
    affected = _filter_precipitation(daily).filter(_is_in_years(extract_year(), years))
    readings = affected.select(*OBSERVATION_KEY, "element_value")
    updated = apply_updates(readings, latest)
    new_stats = checkpoint_dataframe(compute_yearly_country_rainfall(updated, stations))
    _, years = checkpoint_with_affected_years(
        _find_mismatches(stats_table.read(years), new_stats)
    )
    if years:
        stats_table.replace(
            rebalance_by(new_stats.filter(_is_in_years(F.col("year"), years)), "year"),
            years,
        )


def compare_rainfall_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new count and mean side by side for each country-year."""

    def prefix_metrics(stats: DataFrame, prefix: str) -> DataFrame:
        return stats.selectExpr(
            "year",
            "country_code",
            f"num_values AS {prefix}_count",
            f"avg_rain AS {prefix}_avg_rain",
        )

    combined = prefix_metrics(old, "old").unionByName(
        prefix_metrics(new, "new"), allowMissingColumns=True
    )
    return (
        combined.groupBy("year", "country_code")
        .agg(*[F.max(name).alias(name) for name in combined.columns[2:]])
        .fillna({"old_count": 0, "new_count": 0})
    )


def _find_mismatches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return country-years that are missing from one side or differ in count or mean.

    Means are compared with a tolerance, since floating-point sums depend on summation order.
    """
    is_same_sql = """count(*) = 2 AND min(num_values) = max(num_values)
        AND coalesce(max(avg_rain) - min(avg_rain) <= 1e-12 * max(abs(avg_rain) + 1), true)"""
    grouped = old.unionByName(new).groupBy("year", "country_code")
    return grouped.agg(F.expr(is_same_sql).alias("is_same")).filter("NOT is_same")


def _is_in_years(year: Column, years: list[int | None]) -> Column:
    non_null_years = [value for value in years if value is not None]
    return F.nvl2(year, year.isin(non_null_years), F.lit(None in years))


def _filter_precipitation(observations: DataFrame) -> DataFrame:
    return filter_elements(observations, ["PRCP"])
