"""Jobs for the stations and inventory tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import census, enrichment, inventory
from skyledger.operators.columns import union_with_label, with_country_code
from skyledger.sources.exports import resolve_export_path, write_csv
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import checkpoint_dataframe

_PLACE_COLUMNS = (
    "station_id",
    "name",
    "latitude",
    "longitude",
    "country_code",
    "country_name",
)


def enriched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station with its country, state, element counts and years of record."""
    tables = read_tables(
        spark, data_dir, "stations", "countries", "states", "inventory"
    )
    return enrichment.enrich_stations(*tables)


def station_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations overall and by missing WMO ID, year, network, hemisphere and territory."""
    stations = _load_stations_with_country(spark, data_dir)
    return census.summarise_stations(_with_inventory_coverage(stations, data_dir))


def export_country_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export station counts per country to CSV."""
    output_dir = resolve_export_path(spark, output_dir, "country-counts")
    countries, stations = read_tables(spark, data_dir, "countries", "stations")
    counts = checkpoint_dataframe(census.count_stations_by_country(countries, stations))
    write_csv(counts, output_dir)
    return counts


def export_state_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export station counts per state to CSV."""
    output_dir = resolve_export_path(spark, output_dir, "state-counts")
    states, stations = read_tables(spark, data_dir, "states", "stations")
    counts = checkpoint_dataframe(census.count_stations_by_state(states, stations))
    write_csv(counts, output_dir)
    return counts


def wmo_id_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per WMO ID, including a null group for stations without one."""
    return census.count_stations_by_wmo_id(read_table(spark, data_dir, "stations"))


def stations_missing_wmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with no WMO ID."""
    stations = census.stations_missing_wmo(_load_stations_with_country(spark, data_dir))
    return stations.select(*_PLACE_COLUMNS)


def attach_us_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join country names to all stations and state names to US stations only."""
    stations = enrichment.attach_state_for_country(
        _load_stations_with_country(spark, data_dir),
        read_table(spark, data_dir, "states"),
        "US",
    )
    return stations.select(
        "station_id", "name", "country_code", "country_name", "state_code", "state_name"
    )


def station_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inventory into years of record and element counts per station."""
    return inventory.summarise_inventory(read_table(spark, data_dir, "inventory"))


def core_inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventory rows and distinct stations per core element."""
    return inventory.count_core_inventory(read_table(spark, data_dir, "inventory"))


def stations_with_all_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose inventory lists all five core elements."""
    return inventory.find_stations_with_all_core_elements(
        read_table(spark, data_dir, "inventory")
    )


def precipitation_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose inventory lists only precipitation."""
    prcp_only = inventory.find_single_element_stations(
        *read_tables(spark, data_dir, "stations", "inventory")
    )
    return with_country_code(prcp_only).select(
        "station_id", "name", "country_code", "first_year", "last_year"
    )


def station_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join enriched stations to their inventory rows, adding the element column."""
    inventory_df = read_table(spark, data_dir, "inventory")
    return enrichment.join_station_elements(
        enriched_stations(spark, data_dir), inventory_df
    )


def stations_by_year(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Return stations whose period of record starts in, ends in or spans the given year."""
    stations = _with_inventory_coverage(
        read_table(spark, data_dir, "stations"), data_dir
    )
    year_ranges = stations.select("station_id", "name", "first_year", "last_year")
    return census.stations_by_year(year_ranges, year, mode="either")


def stations_per_network_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations for each value of gsn_flag and hcn_crn_flag."""
    stations = read_table(spark, data_dir, "stations")
    counts = {
        "gsn_flag": census.count_stations_by_gsn_flag(stations),
        "hcn_crn_flag": census.count_stations_by_hcn_crn_flag(stations),
    }
    return union_with_label("flag_name", counts).toDF(
        "flag_name", "flag_value", "num_stations"
    )


def stations_in_multiple_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that belong to GSN and also to HCN or CRN."""
    stations = census.stations_in_multiple_networks(
        _load_stations_with_country(spark, data_dir)
    )
    return stations.select(*_PLACE_COLUMNS, *census.NETWORK_FLAGS)


def southern_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations in the southern hemisphere."""
    stations = census.southern_stations(_load_stations_with_country(spark, data_dir))
    return stations.select(*_PLACE_COLUMNS)


def territory_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations in the territories of the United States."""
    stations = census.territory_stations(_load_stations_with_country(spark, data_dir))
    return stations.select(*_PLACE_COLUMNS)


def active_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, opened and closed stations per country and year."""
    stations = read_table(spark, data_dir, "stations")
    return census.count_active_stations_by_year(
        _with_inventory_coverage(stations, data_dir)
    )


def _load_stations_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.attach_country(
        *read_tables(spark, data_dir, "stations", "countries")
    )


def _with_inventory_coverage(stations: DataFrame, data_dir: str) -> DataFrame:
    inventory_df = read_table(stations.sparkSession, data_dir, "inventory")
    return enrichment.attach_coverage(stations, inventory_df)
