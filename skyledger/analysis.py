"""The standard analysis: a restartable job that builds eight CSV exports from source files."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import census, enrichment, rainfall, temperature
from skyledger.operators.columns import union_with_label
from skyledger.sources.exports import count_export_rows, write_csv, write_single_csv
from skyledger.sources.files import Folder
from skyledger.sources.source_tree import DAILY, parse_source, read_source_lines
from skyledger.spatial import distances
from skyledger.workspace import checkpoint_dataframe

# The only export written with a header row.
_EXPORT_NAME_WITH_HEADER = "trimmed_rainfall"


def run_analysis(
    spark: SparkSession, source_dir: str, output_dir: str, country: str = "NZ"
) -> DataFrame:
    """Write each export to its own directory in ``output_dir`` and return the row counts.

    ``country`` selects the country for the distance and temperature exports. Completed exports are
    never rewritten, and sources needed only by them are not read. Partial output from an
    interrupted run is renamed to ``_unfinished-...`` for inspection, and the export is recomputed.
    """
    context = _ExportContext(spark, source_dir, country)
    writers = {
        "stations": context.write_stations,
        "countries": context.write_countries,
        "states": context.write_states,
        "station_pairs": context.write_station_pairs,
        "temperatures": context.write_temperatures,
        "total_rainfall": context.write_total_rainfall,
        "yearly_rainfall": context.write_yearly_rainfall,
        "trimmed_rainfall": context.write_trimmed_rainfall,
    }
    output = Folder(spark, output_dir)
    row_counts = {}
    for name, writer in writers.items():
        output.complete_once(name, writer)
        row_counts[name] = count_export_rows(
            spark, f"{output.path}/{name}", name == _EXPORT_NAME_WITH_HEADER
        )
    return union_with_label("export_name", row_counts)


def export_total_rainfall(
    yearly_rainfall: DataFrame, countries: DataFrame, path: str
) -> DataFrame:
    """Write total rainfall per country to a single CSV file and return it."""
    enriched = enrichment.with_country_name(
        rainfall.compute_total_country_rainfall(yearly_rainfall), countries
    )
    totals = checkpoint_dataframe(
        enriched.select("country_name", "country_code", "total_rain")
    )
    write_single_csv(totals, path)
    return totals


def export_yearly_rainfall(
    yearly_rainfall: DataFrame, countries: DataFrame, path: str
) -> DataFrame:
    """Write mean rainfall per country and year to a single CSV, wettest first, and return it."""
    enriched = enrichment.with_country_name(yearly_rainfall, countries)
    means = checkpoint_dataframe(
        enriched.select("year", "country_name", "country_code", "avg_rain")
    )
    write_single_csv(
        means, path, [F.desc_nulls_last("avg_rain"), "year", "country_code"]
    )
    return means


def export_trimmed_rainfall(
    yearly_rainfall: DataFrame, countries: DataFrame, path: str
) -> DataFrame:
    """Write each country's trimmed mean to one CSV with a header, wettest first, and return it."""
    enriched = enrichment.with_country_name(
        rainfall.compute_trimmed_country_rainfall(yearly_rainfall), countries
    )
    means = checkpoint_dataframe(
        enriched.select("country_code", "country_name", "mean_yearly_rain", "num_years")
    )
    sort_order = [F.desc("mean_yearly_rain"), "country_code"]
    write_single_csv(means.drop("num_years"), path, sort_order, header=True)
    return means


class _ExportContext:
    """Export writers for a single run, with shared DataFrames computed lazily and cached."""

    def __init__(self, spark: SparkSession, source_dir: str, country: str):
        self.spark = spark
        self.source_dir = source_dir
        self.country = country

    @cached_property
    def stations(self) -> DataFrame:
        return checkpoint_dataframe(self._source("stations"))

    @cached_property
    def countries(self) -> DataFrame:
        return checkpoint_dataframe(self._source("countries"))

    @cached_property
    def states(self) -> DataFrame:
        return checkpoint_dataframe(self._source("states"))

    @cached_property
    def yearly_rainfall(self) -> DataFrame:
        daily = self._observations(F.col("line").contains(",PRCP"))
        return checkpoint_dataframe(
            rainfall.compute_yearly_country_rainfall(daily, self.stations)
        )

    def write_stations(self, path: str) -> None:
        inventory = self._source("inventory")
        enriched = enrichment.enrich_stations(
            self.stations, self.countries, self.states, inventory
        )
        write_csv(enriched, path)

    def write_countries(self, path: str) -> None:
        write_csv(census.count_stations_by_country(self.countries, self.stations), path)

    def write_states(self, path: str) -> None:
        write_csv(census.count_stations_by_state(self.states, self.stations), path)

    def write_station_pairs(self, path: str) -> None:
        write_csv(
            distances.compute_station_pair_distances(self.stations, self.country), path
        )

    def write_temperatures(self, path: str) -> None:
        daily = self._observations(F.col("line").startswith(self.country))
        write_csv(
            temperature.get_country_temperatures(daily, self.stations, self.country),
            path,
        )

    def write_total_rainfall(self, path: str) -> None:
        export_total_rainfall(self.yearly_rainfall, self.countries, path)

    def write_yearly_rainfall(self, path: str) -> None:
        export_yearly_rainfall(self.yearly_rainfall, self.countries, path)

    def write_trimmed_rainfall(self, path: str) -> None:
        export_trimmed_rainfall(self.yearly_rainfall, self.countries, path)

    def _observations(self, line_filter: Column) -> DataFrame:
        """Read daily observations, prefiltering raw lines to avoid parsing irrelevant ones."""
        lines = read_source_lines(self.spark, self.source_dir, DAILY)
        return parse_source(lines.filter(line_filter), DAILY)

    def _source(self, name: str) -> DataFrame:
        return parse_source(read_source_lines(self.spark, self.source_dir, name), name)
