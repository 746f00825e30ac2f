"""Jobs that persist a table and apply a batch of changes to it.

Rerunning a job with the same ``output_dir`` continues from the existing table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.maintenance import archive, history, rainfall_figures, station_list
from skyledger.sources.tables import read_tables
from skyledger.workspace import new_scratch_path


def merge_daily_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update feed into the archive table and return the current observations."""
    daily, updates = read_tables(spark, data_dir, "daily", "daily_updates")
    table = archive.archive_table(
        spark, output_dir or new_scratch_path(spark, "archive")
    )
    if not table.exists():
        archive.overwrite_archive(table, daily)
    archive.merge_updates(table, updates)
    return archive.read_current_observations(table)


def merge_station_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new station file into the station table and return each station's merge status."""
    output_dir = output_dir or new_scratch_path(spark, "station-list")
    stations, lines = read_tables(spark, data_dir, "stations", "station_lines")
    table = station_list.station_table(spark, f"{output_dir}/stations")
    if not table.exists():
        table.replace(stations)
    conflicts = station_list.conflict_table(spark, f"{output_dir}/conflicts")
    return station_list.upsert_stations(table, conflicts, lines)


def refresh_yearly_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh country rainfall statistics from the update feed and return old and new values."""
    daily, updates, stations = read_tables(
        spark, data_dir, "daily", "daily_updates", "stations"
    )
    output_dir = output_dir or new_scratch_path(spark, "rainfall")
    baseline = rainfall_figures.rainfall_stats_table(spark, f"{output_dir}/before")
    current = rainfall_figures.rainfall_stats_table(spark, output_dir)
    if not baseline.exists():
        rainfall_figures.rebuild_rainfall_stats(baseline, daily, stations)
    if not current.exists():
        current.replace(baseline.read())
    rainfall_figures.refresh_rainfall_stats(current, daily, updates, stations)
    return rainfall_figures.compare_rainfall_stats(baseline.read(), current.read())


def observation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every observation version with its validity interval (SCD Type 2)."""
    table = history.history_table(
        spark, output_dir or new_scratch_path(spark, "history")
    )
    daily, updates = read_tables(spark, data_dir, "daily", "daily_updates")
    table.replace(history.build_observation_versions(daily, updates))
    return table.read().drop("year")


def archive_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: str = "2018-01-05T00:00:00Z",
) -> DataFrame:
    """Return the archive as of ``moment``, building the history table first if it is missing."""
    table = history.history_table(
        spark, output_dir or new_scratch_path(spark, "history")
    )
    if not table.exists():
        observation_history(spark, data_dir, table.path)
    versions = history.archive_as_of(table, F.lit(moment).cast("timestamp"))
    return versions.drop("valid_from", "valid_to", "year")
