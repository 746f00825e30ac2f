"""Profiling and data quality jobs for the daily observations table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.maintenance import intake
from skyledger.operators import (
    enrichment,
    inventory,
    quality,
    station_days,
    stats,
    unpaired,
)
from skyledger.operators.columns import (
    exclude_elements,
    filter_elements,
    union_with_label,
)
from skyledger.plans.stations import enriched_stations
from skyledger.schemas import OBSERVATION_COLUMNS
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import new_scratch_path


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the daily table and the four metadata tables."""
    table_names = ("daily", "stations", "inventory", "countries", "states")
    shapes = {
        name: stats.get_table_shape(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_label("table_name", shapes)


def first_observations(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """Return the earliest n observations, sorting on all columns for a deterministic result."""
    sort_columns = ["date", *[name for name in OBSERVATION_COLUMNS if name != "date"]]
    return stats.get_first_rows(read_table(spark, data_dir, "daily"), n, sort_columns)


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its enriched station metadata."""
    daily = read_table(spark, data_dir, "daily")
    return enrichment.enrich_observations(daily, enriched_stations(spark, data_dir))


def unknown_station_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all observed station IDs exist in the stations table and count missing IDs."""
    return quality.check_station_id_integrity(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with no matching row in the stations table."""
    return quality.find_orphan_observations(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def core_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per core element."""
    return quality.core_observation_counts(read_table(spark, data_dir, "daily"))


def split_core_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write core and non-core observations to separate Parquet tables; return counts by element."""
    output_dir = output_dir or new_scratch_path(spark, "split")
    daily = read_table(spark, data_dir, "daily")
    summaries = {}
    for group, group_df in (
        ("core", filter_elements(daily)),
        ("other", exclude_elements(daily)),
    ):
        group_df.write.parquet(f"{output_dir}/{group}")
        reloaded = spark.read.schema(daily.schema).parquet(f"{output_dir}/{group}")
        summaries[group] = quality.summarise_elements(reloaded)
    return union_with_label("element_group", summaries).select(
        "element", "element_group", "num_rows", "num_stations"
    )


def daily_element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each station-day reported TMIN, TMAX or both."""
    element_sets = unpaired.collect_daily_element_sets(
        read_table(spark, data_dir, "daily")
    )
    return unpaired.with_element_flags(element_sets)


def tmin_without_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-days with TMIN but no TMAX."""
    return unpaired.tmin_without_tmax(read_table(spark, data_dir, "daily"))


def network_stations_missing_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GSN, HCN and CRN stations that have days with TMIN but no TMAX."""
    daily, stations = read_tables(spark, data_dir, "daily", "stations")
    return unpaired.find_network_stations_missing_tmax(daily, stations)


def missing_tmax_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and days with TMIN but no TMAX per network."""
    return unpaired.count_missing_tmax_by_network(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inventory year ranges against the years observed in the daily table."""
    return inventory.reconcile_inventory(
        *read_tables(spark, data_dir, "daily", "inventory")
    )


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (station_id, date, element) keys and flag those with conflicting values."""
    return quality.repeated_observations(read_table(spark, data_dir, "daily"))


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of data quality issue by source and year, with rollup subtotals."""
    return quality.summarize_quality_by_source(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days reported and the longest gap per station, core element and year."""
    return station_days.record_completeness(read_table(spark, data_dir, "daily"))


def screen_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily values that pass plausibility checks, quarantine the rest, and return both."""
    output_dir = output_dir or new_scratch_path(spark, "screened")
    passed_table = intake.screened_table(spark, f"{output_dir}/passed")
    quarantine_table = intake.screened_table(spark, f"{output_dir}/quarantine")
    intake.screen_and_store(
        read_table(spark, data_dir, "daily"), passed_table, quarantine_table
    )
    return passed_table.read().union(quarantine_table.read()).drop("year")
