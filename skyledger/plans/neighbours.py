"""Spatial jobs based on station locations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.exports import resolve_export_path, write_ordered_csv
from skyledger.sources.tables import read_table, read_tables
from skyledger.spatial import (
    distances,
    groups,
    homogenization,
    interpolation,
    nearby_series,
)


def export_station_pair_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = "NZ",
    one_file: bool = True,
) -> DataFrame:
    """Export the pairwise distances between a country's stations, nearest pair first."""
    output_dir = resolve_export_path(spark, output_dir, "distances")
    pairs = distances.compute_station_pair_distances(
        read_table(spark, data_dir, "stations"), country
    )
    write_ordered_csv(pairs, output_dir, distances.NEAREST_FIRST, one_file)
    return pairs


def closest_pair_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's two closest stations that are not co-located."""
    return distances.closest_pair_per_country(read_table(spark, data_dir, "stations"))


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of every station, with no distance limit."""
    return distances.nearest_stations(read_table(spark, data_dir, "stations"), k)


def station_proximity_groups(
    spark: SparkSession, data_dir: str, link_km: float = 10.0
) -> DataFrame:
    """Cluster stations into connected components, linking those within ``link_km``."""
    return groups.cluster_stations_by_proximity(
        read_table(spark, data_dir, "stations"), link_km
    )


def fill_tmax_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing TMAX from the same day's temperature range at stations within 25 km."""
    daily, stations = read_tables(spark, data_dir, "daily", "stations")
    return nearby_series.fill_tmax_from_neighbours(daily, stations)


def pair_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate TMAX between stations within 25 km to reveal duplicates and faulty instruments."""
    daily, stations = read_tables(spark, data_dir, "daily", "stations")
    return nearby_series.compute_pair_temperature_correlation(daily, stations)


def rainfall_grid_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate yearly station rainfall onto a one-degree global grid."""
    return interpolation.interpolate_rainfall_grid(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def regional_rain_events(
    spark: SparkSession, data_dir: str, link_km: float = 100.0
) -> DataFrame:
    """Detect heavy rain events that span nearby stations and consecutive days."""
    return groups.detect_rain_events(
        *read_tables(spark, data_dir, "daily", "stations"), link_km
    )


def temperature_breakpoints(
    spark: SparkSession, data_dir: str, table: str = "daily"
) -> DataFrame:
    """Detect months with a step change in a station's temperature relative to its neighbours."""
    return homogenization.detect_breaks(
        *read_tables(spark, data_dir, table, "stations")
    )


def homogenize_temperature_series(
    spark: SparkSession, data_dir: str, table: str = "daily"
) -> DataFrame:
    """Correct each station's monthly temperatures for step changes caused by instrument changes."""
    return homogenization.homogenize(*read_tables(spark, data_dir, table, "stations"))
