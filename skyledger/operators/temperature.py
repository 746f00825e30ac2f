"""Raw minimum and maximum temperatures for one country, in tenths of a degree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.census import filter_stations_by_country
from skyledger.operators.columns import (
    filter_elements,
    with_calendar_date,
    with_country_code,
    with_year,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import with_row_position
from skyledger.schemas import TEMPERATURE_ELEMENTS


def get_country_temperatures(
    daily: DataFrame, stations: DataFrame, country_code: str = "NZ"
) -> DataFrame:
    """Return the TMIN and TMAX rows of a country's listed stations, with country, name and year."""
    readings = filter_elements(
        filter_stations_by_country(daily, country_code), TEMPERATURE_ELEMENTS
    )
    station_names = with_country_code(
        filter_stations_by_country(stations, country_code)
    ).select("station_id", "country_code", "name")
    return with_year(join_lookup(readings, station_names, ["station_id"], "inner"))


def yearly_mean_temperature(temps: DataFrame) -> DataFrame:
    """Compute yearly means of :func:`get_country_temperatures`, overall and per element."""
    return temps.groupBy("year").agg(
        F.expr("count(element_value) AS num_values"),
        F.expr("avg(element_value) AS avg_temp"),
        F.expr("avg(element_value) FILTER (WHERE element = 'TMIN') AS avg_tmin"),
        F.expr("avg(element_value) FILTER (WHERE element = 'TMAX') AS avg_tmax"),
    )


def daily_mean_temperature(temps: DataFrame) -> DataFrame:
    """Average across stations per day and element. Invalid dates are grouped under a null date."""
    return (
        with_calendar_date(temps)
        .groupBy("obs_date", "element")
        .agg(
            F.count("element_value").alias("num_values"),
            F.avg("element_value").alias("avg_temp"),
        )
    )


def build_station_series(temps: DataFrame) -> DataFrame:
    """Build one series per station and element, with a 1-based ``seq`` ordered by date and value.

    An automatic station can account for a large share of all rows, so the sort is distributed
    rather than run in one task per series.
    """
    series_keys = ["station_id", "element"]
    sort_columns = ["obs_date", "element_value"]
    readings = with_calendar_date(temps).select(*series_keys, "name", *sort_columns)
    numbered = with_row_position(
        readings, series_keys, [F.asc_nulls_last(name) for name in sort_columns]
    )
    return numbered.selectExpr(
        "station_id", "name", "element", "rows_before + 1 AS seq", *sort_columns
    )
