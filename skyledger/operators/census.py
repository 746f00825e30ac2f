"""Station filters and counts by network, location and period of record."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import blank_to_null
from skyledger.operators.columns import with_country_code
from skyledger.operators.ranking import with_count_rank

NETWORK_FLAGS = ("gsn_flag", "hcn_crn_flag")

# Network membership predicates. GSN has its own flag column; HCN and CRN share one.
_IN_GSN = "gsn_flag = 'GSN'"
_IN_HCN = "hcn_crn_flag = 'HCN'"
_IN_CRN = "hcn_crn_flag = 'CRN'"
_IN_ANY_NETWORK = f"{_IN_GSN} OR {_IN_HCN} OR {_IN_CRN}"
_IN_MULTIPLE_NETWORKS = f"{_IN_GSN} AND ({_IN_HCN} OR {_IN_CRN})"
_IS_SOUTHERN = "latitude < 0"


def filter_stations_by_country(stations: DataFrame, code: str) -> DataFrame:
    """Filter to one country, using a ``station_id`` prefix match to allow predicate pushdown."""
    if len(code) != 2:
        raise ValueError(f"A country code has two characters, not {code!r}")
    return stations.filter(F.col("station_id").startswith(code))


def stations_missing_wmo(stations: DataFrame) -> DataFrame:
    """Return stations whose WMO ID is null or blank."""
    return stations.filter(_lacks_wmo_id())


def stations_in_any_network(stations: DataFrame) -> DataFrame:
    """Return the ID and both network flags of stations in GSN, HCN or CRN."""
    return stations.select("station_id", *NETWORK_FLAGS).filter(_IN_ANY_NETWORK)


def stations_in_multiple_networks(stations: DataFrame) -> DataFrame:
    """Return stations that are in GSN and also in HCN or CRN."""
    return stations.filter(_IN_MULTIPLE_NETWORKS)


def southern_stations(stations: DataFrame) -> DataFrame:
    """Return stations strictly south of the equator."""
    return stations.filter(_IS_SOUTHERN)


def stations_by_country_name(
    enriched: DataFrame, text: str = "United States"
) -> DataFrame:
    """Return stations whose country name contains ``text``, including those in territories."""
    return enriched.filter(_country_name_contains(text))


def territory_stations(
    enriched: DataFrame, text: str = "United States", code: str = "US"
) -> DataFrame:
    """Return stations in a country's territories, which share its name but not its code."""
    return enriched.filter(_is_territory(text, code))


def stations_by_year(
    enriched: DataFrame,
    year: int = 2017,
    mode: Literal["boundary", "active", "either"] = "boundary",
) -> DataFrame:
    """Return stations whose record starts or ends in ``year``, spans it, or either, per ``mode``.

    Adds the ``is_boundary`` and ``is_active`` flags; comparisons with a null year count as false.
    """
    predicates = {
        "boundary": "is_boundary",
        "active": "is_active",
        "either": "is_boundary OR is_active",
    }
    if mode not in predicates:
        raise ValueError(f"mode must be one of {sorted(predicates)}, not {mode!r}")
    is_active = (
        F.lit(year).between(F.col("first_year"), F.col("last_year")).eqNullSafe(True)
    )
    flagged = enriched.withColumns(
        {"is_boundary": _is_first_or_last_year(year), "is_active": is_active}
    )
    return flagged.filter(predicates[mode])


def summarise_stations(enriched: DataFrame, year: int = 2017) -> DataFrame:
    """Return one row of station counts for the filters in this module, computed in one pass."""
    predicates = {
        "num_missing_wmo": _lacks_wmo_id(),
        f"num_boundary_{year}": _is_first_or_last_year(year),
        "num_gsn": F.expr(_IN_GSN),
        "num_hcn": F.expr(_IN_HCN),
        "num_crn": F.expr(_IN_CRN),
        "num_any_network": F.expr(_IN_ANY_NETWORK),
        "num_multi_network": F.expr(_IN_MULTIPLE_NETWORKS),
        "num_southern": F.expr(_IS_SOUTHERN),
        "num_us_named": _country_name_contains("United States"),
        "num_us_territory": _is_territory("United States", "US"),
    }
    counts = [
        F.count_if(predicate).alias(name) for name, predicate in predicates.items()
    ]
    return enriched.agg(F.count("*").alias("num_stations"), *counts)


def count_stations_by(stations: DataFrame, column: str) -> DataFrame:
    """Count stations by a space-padded column, treating blanks as null. Assumes unique IDs."""
    grouped = stations.groupBy(blank_to_null(column).alias(column))
    return grouped.agg(F.count("*").alias("num_stations"))


def count_stations_by_gsn_flag(stations: DataFrame) -> DataFrame:
    """Count stations per GSN flag value, including unflagged stations."""
    return count_stations_by(stations, "gsn_flag")


def count_stations_by_hcn_crn_flag(stations: DataFrame) -> DataFrame:
    """Count stations per HCN/CRN flag value, including unflagged stations."""
    return count_stations_by(stations, "hcn_crn_flag")


def count_stations_by_wmo_id(stations: DataFrame) -> DataFrame:
    """Count stations per WMO ID, ranked by descending count. Missing IDs are grouped under null."""
    return with_count_rank(count_stations_by(stations, "wmo_id"), "num_stations")


def count_stations_by_country(countries: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every country with its station count, or null if it has no stations."""
    return _with_station_count(countries, with_country_code(stations), "country_code")


def count_stations_by_state(states: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every state with its station count, or null if it has no stations."""
    return _with_station_count(states, stations, "state_code")


def count_active_stations_by_year(enriched: DataFrame) -> DataFrame:
    """Count active, opened and closed stations per country and year.

    Stations are pre-aggregated by year range, so only distinct ranges are exploded into years.
    """
    year_ranges = (
        with_country_code(enriched.filter("first_year <= last_year"))
        .groupBy("country_code", "first_year", "last_year")
        .agg(F.count("*").alias("stations"))
    )
    return (
        year_ranges.withColumn("year", F.explode(F.sequence("first_year", "last_year")))
        .groupBy("country_code", "year")
        .agg(
            F.expr("sum(stations) AS num_active"),
            F.expr("sum(if(year = first_year, stations, 0)) AS num_opened"),
            F.expr("sum(if(year = last_year, stations, 0)) AS num_closed"),
        )
    )


def _with_station_count(
    dimension: DataFrame, stations: DataFrame, code: str
) -> DataFrame:
    counts = stations.groupBy(code).agg(F.count("*").alias("num_stations"))
    return dimension.join(counts, code, "left")


def _lacks_wmo_id() -> Column:
    return blank_to_null("wmo_id").isNull()


def _is_first_or_last_year(year: int) -> Column:
    return F.col("first_year").eqNullSafe(year) | F.col("last_year").eqNullSafe(year)


def _country_name_contains(text: str) -> Column:
    return F.col("country_name").contains(text)


def _is_territory(text: str, code: str) -> Column:
    return _country_name_contains(text) & (F.col("country_code") != code)
