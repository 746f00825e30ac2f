"""Enrich stations with country, state and coverage, and observations with station metadata.

The country and state tables have one row per two-character code, so they are always broadcast.
The station table grows with the archive, so it is broadcast only after a size check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.columns import with_country_code
from skyledger.operators.inventory import summarise_inventory
from skyledger.operators.joins import Lookup, join_lookup

ENRICHED_COLUMNS = (
    "station_id",
    "state_code",
    "country_code",
    "latitude",
    "longitude",
    "elevation",
    "name",
    "gsn_flag",
    "hcn_crn_flag",
    "wmo_id",
    "country_name",
    "state_name",
    "core_elem_count",
    "other_elem_count",
    "all_elem_count",
    "first_year",
    "last_year",
)


def deduplicate_codes(code_table: DataFrame) -> DataFrame:
    """Deduplicate a raw country or state table, keeping the minimum name per non-null code."""
    code_col, name_col = code_table.columns
    return (
        code_table.dropna(subset=[code_col])
        .groupBy(code_col)
        .agg(F.min(name_col).alias(name_col))
    )


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` by looking up ``country_code``; null for an unknown code."""
    joined = df.join(F.broadcast(countries), "country_code", "left")
    return joined.select(*df.columns, "country_name")


def attach_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each station's ``country_code`` and ``country_name``."""
    return with_country_name(with_country_code(stations), countries)


def attach_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name`` to all stations, regardless of country."""
    joined = stations.join(F.broadcast(states), "state_code", "left")
    return joined.select(*stations.columns, "state_name")


def attach_state_for_country(
    stations: DataFrame, states: DataFrame, country_code: str = "US"
) -> DataFrame:
    """Add ``state_name`` for the stations of one country, and null for all others."""
    state_name = F.when(
        F.col("station_id").startswith(country_code), F.col("state_name")
    )
    return attach_state(stations, states).withColumn("state_name", state_name)


def attach_coverage(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the year range and element counts; null for a station without inventory rows."""
    return stations.join(summarise_inventory(inventory), "station_id", "left")


def enrich_stations(
    stations: DataFrame,
    countries: DataFrame,
    states: DataFrame,
    inventory: DataFrame,
    ids_repeat: bool = False,
) -> DataFrame:
    """Add country, state and coverage to each station and select :data:`ENRICHED_COLUMNS`.

    Set ``ids_repeat`` for a raw station file, where duplicate ids can skew the join.
    """
    if ids_repeat:
        with_coverage = join_lookup(
            stations, summarise_inventory(inventory), ["station_id"]
        )
    else:
        with_coverage = attach_coverage(stations, inventory)
    return attach_state(attach_country(with_coverage, countries), states).select(
        *ENRICHED_COLUMNS
    )


def get_station_countries(stations: DataFrame) -> DataFrame:
    """Return the ``country_code`` of each ``station_id`` in the station table.

    Observations join to this mapping instead of parsing their own station id, so that an unknown
    station is never attributed to a country based on its id prefix.
    """
    return with_country_code(stations.select("station_id"))


def enrich_observations(daily: DataFrame, enriched_stations: DataFrame) -> DataFrame:
    """Add all station columns to each observation; null for an unknown station."""
    return join_lookup(daily, enriched_stations, ["station_id"])


def join_station_elements(
    enriched_stations: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Left join enriched stations to their inventory rows; ``element`` is null if unmatched."""
    station_lookup = Lookup(enriched_stations, ["station_id"])
    matched = station_lookup.join(inventory.select("station_id", "element"), "inner")
    unmatched = station_lookup.rows.filter("all_elem_count IS NULL")
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return combined.select(*enriched_stations.columns, "element")
