"""Jobs that ingest the downloaded source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analysis import run_analysis
from skyledger.maintenance import intake
from skyledger.operators.columns import union_with_label
from skyledger.operators.enrichment import enrich_stations, deduplicate_codes
from skyledger.sources.exports import resolve_export_path, write_ordered_csv
from skyledger.sources.fixed_width import (
    read_countries,
    read_inventory,
    read_states,
    read_stations,
)
from skyledger.sources.source_tree import profile_files, unpack_sources
from skyledger.sources.tables import read_table
from skyledger.sources.year_files import read_daily, read_daily_year, read_daily_years
from skyledger.workspace import new_scratch_path, checkpoint_dataframe


def load_station_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixed-width station file, one row per line."""
    source_dir = unpack_sources(spark, data_dir, "stations")
    return read_stations(spark, f"{source_dir}/stations")


def load_inventory_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixed-width inventory file, one row per line."""
    source_dir = unpack_sources(spark, data_dir, "inventory")
    return read_inventory(spark, f"{source_dir}/inventory")


def load_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country and state files into one table of codes and names."""
    source_dir = unpack_sources(spark, data_dir, "countries", "states")
    code_lists = {
        "countries": read_countries(spark, f"{source_dir}/countries"),
        "states": read_states(spark, f"{source_dir}/states"),
    }
    return union_with_label("list_name", code_lists).toDF("list_name", "code", "name")


def load_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all gzipped year files into observations, including malformed lines."""
    source_dir = unpack_sources(spark, data_dir, "daily")
    return read_daily(spark, f"{source_dir}/daily")


def count_archive_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations in the files for 2010, 2017, 2010 to 2015, and all years."""
    daily_dir = f"{unpack_sources(spark, data_dir, 'daily')}/daily"
    selections = {
        "2010": read_daily_year(spark, daily_dir, 2010),
        "2017": read_daily_year(spark, daily_dir, 2017),
        "2010-2015": read_daily_years(spark, daily_dir, range(2010, 2016)),
        "all": read_daily(spark, daily_dir),
    }
    row_count = F.count("*").alias("num_observations")
    return union_with_label(
        "selection", {name: daily.agg(row_count) for name, daily in selections.items()}
    )


def profile_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line, record and column counts and the sizes of each source file."""
    return profile_files(spark, unpack_sources(spark, data_dir))


def build_enriched_stations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Build the enriched station table from the four metadata files, and export it."""
    output_dir = resolve_export_path(spark, output_dir, "enriched-stations")
    source_dir = unpack_sources(
        spark, data_dir, "stations", "countries", "states", "inventory"
    )
    enriched = checkpoint_dataframe(
        enrich_stations(
            read_stations(spark, f"{source_dir}/stations").filter(
                "station_id IS NOT NULL"
            ),
            deduplicate_codes(read_countries(spark, f"{source_dir}/countries")),
            deduplicate_codes(read_states(spark, f"{source_dir}/states")),
            read_inventory(spark, f"{source_dir}/inventory"),
            ids_repeat=True,
        )
    )
    write_ordered_csv(enriched, output_dir, one_file=one_file)
    return enriched


def run_full_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight standard exports, skipping completed ones, and return their row counts."""
    output_dir = output_dir or new_scratch_path(spark, "analysis")
    source_dir = unpack_sources(spark, data_dir, into=f"{output_dir}/sources")
    return run_analysis(spark, source_dir, output_dir)


def validate_and_store_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the valid lines of the year files by year, quarantine the rest, and count both."""
    output_dir = output_dir or new_scratch_path(spark, "validated")
    return intake.validate_and_store(
        read_table(spark, data_dir, "daily_lines"),
        read_table(spark, data_dir, "stations"),
        intake.accepted_table(spark, f"{output_dir}/accepted"),
        intake.quarantine_table(spark, f"{output_dir}/quarantine"),
    )
