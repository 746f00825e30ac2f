"""Find unpaired days, on which a station reported TMIN but no TMAX.

These checks only test whether rows exist. A row counts even if its value is null or flagged, and
IDs and dates are compared as raw strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.census import NETWORK_FLAGS, stations_in_any_network
from skyledger.operators.columns import filter_elements
from skyledger.operators.joins import Lookup
from skyledger.schemas import TEMPERATURE_ELEMENTS


def collect_daily_element_sets(
    daily: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """Collect the given elements reported per station and date into a sorted ``elements`` array."""
    reported = [
        F.when(F.col(_flag_column_name(element)), element)
        for element in sorted(elements)
    ]
    element_array = F.array_compact(F.array(*reported)).alias("elements")
    return _aggregate_element_flags(daily, elements).select(
        "station_id", "date", element_array
    )


def with_element_flags(
    element_sets: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """Add a flag per element, e.g. ``has_tmin``, to :func:`collect_daily_element_sets` output."""
    return element_sets.withColumns(
        {
            _flag_column_name(name): F.array_contains("elements", name)
            for name in elements
        }
    )


def tmin_without_tmax(daily: DataFrame) -> DataFrame:
    """Return the ``station_id`` and ``date`` of every day with TMIN but no TMAX."""
    element_flags = _aggregate_element_flags(daily, TEMPERATURE_ELEMENTS)
    return element_flags.filter("has_tmin AND NOT has_tmax").select(
        "station_id", "date"
    )


def summarize_days_by_station(station_days: DataFrame) -> DataFrame:
    """Aggregate station-days to each station's ``first_date`` and ``num_days``."""
    return station_days.groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.count("*").alias("num_days")
    )


def find_network_stations_missing_tmax(
    daily: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return network stations with unpaired days, with their flags, first such date and count."""
    network_stations = Lookup(stations_in_any_network(stations), ["station_id"])
    # An early semi join removes most of the shuffled data, but only helps if it can be broadcast.
    if network_stations.is_small:
        daily = network_stations.join(daily, "left_semi")
    return network_stations.rows.join(
        summarize_days_by_station(tmin_without_tmax(daily)), "station_id"
    )


def count_missing_tmax_by_network(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Count unpaired days and the network stations that have them, per network flag and value."""
    return (
        find_network_stations_missing_tmax(daily, stations)
        .unpivot("num_days", list(NETWORK_FLAGS), "flag_name", "flag_value")
        .groupBy("flag_name", "flag_value")
        .agg(F.count("*").alias("num_stations"), F.sum("num_days").alias("num_days"))
    )


def _aggregate_element_flags(daily: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Compute one presence flag per element for each station-day.

    Unlike ``collect_set``, boolean flags can use a plain hash aggregate.
    """
    flags = [
        F.bool_or(F.col("element") == name).alias(_flag_column_name(name))
        for name in elements
    ]
    return filter_elements(daily, elements).groupBy("station_id", "date").agg(*flags)


def _flag_column_name(element: str) -> str:
    return f"has_{element.lower()}"
