"""Streaming jobs that process all available input files and return the stored result.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.maintenance.archive import archive_table, read_current_observations
from skyledger.sources.tables import read_table, read_tables, stream_table
from skyledger.sources.year_files import stream_daily
from skyledger.streaming import feed, ingest, observations
from skyledger.workspace import new_scratch_path


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming year files to a table and return its control totals by year and element."""
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    landing_path = f"{output_dir}/landing"
    table_path = f"{output_dir}/observations"
    ingest.start_landing(
        stream_table(spark, data_dir, "daily_lines"), landing_path
    ).awaitTermination()
    ingest.start_ingest(
        stream_daily(spark, landing_path), table_path
    ).awaitTermination()
    return ingest.compute_control_totals(spark, table_path)


def stream_yearly_country_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate rainfall by country and year from the observation stream."""
    table = observations.get_rainfall_table(
        spark, output_dir or new_scratch_path(spark, "live-rainfall")
    )
    stations, countries = read_tables(spark, data_dir, "stations", "countries")
    daily = stream_table(spark, data_dir, "daily")
    observations.start_country_rainfall(
        daily, stations, countries, table
    ).awaitTermination()
    return table.read()


def stream_station_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each station's record highs and lows from the observation stream."""
    table = observations.get_station_records_table(
        spark, output_dir or new_scratch_path(spark, "records")
    )
    daily = stream_table(spark, data_dir, "daily")
    observations.start_station_records(daily, table).awaitTermination()
    return observations.read_station_records(table)


def stream_apply_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update stream and return the current version of each observation in it."""
    table = archive_table(spark, output_dir or new_scratch_path(spark, "live-archive"))
    updates = stream_table(spark, data_dir, "daily_updates")
    feed.start_update_merge(updates, table).awaitTermination()
    return read_current_observations(table)


def stream_overdue_tmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track station-days whose TMAX had not arrived within 48 hours of their TMIN."""
    table = feed.get_arrivals_table(
        spark, output_dir or new_scratch_path(spark, "arrivals")
    )
    updates = stream_table(spark, data_dir, "daily_updates")
    daily = read_table(spark, data_dir, "daily")
    feed.start_arrival_tracking(updates, daily, table).awaitTermination()
    return feed.find_overdue_days(table)


def stream_daily_feed_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count updates, deletes and late-arriving readings by day and country."""
    table = feed.get_feed_counts_table(
        spark, output_dir or new_scratch_path(spark, "feed-counts")
    )
    updates = stream_table(spark, data_dir, "daily_updates")
    feed.start_feed_counts(updates, table).awaitTermination()
    return table.read()
