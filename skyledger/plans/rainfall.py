"""Precipitation jobs: country rankings, outlier analysis, map tables and station extremes."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import analysis
from skyledger.operators import enrichment, extremes, rainfall, regions, stats
from skyledger.operators.columns import union_with_label
from skyledger.sources.exports import resolve_export_path, read_export
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import new_scratch_path, checkpoint_dataframe


def rainfall_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precipitation reading with its year, country and station's first year."""
    daily, stations, countries, inventory = read_tables(
        spark, data_dir, "daily", "stations", "countries", "inventory"
    )
    enriched = enrichment.attach_country(
        enrichment.attach_coverage(stations, inventory), countries
    )
    return rainfall.rainfall_observations(daily, enriched)


def export_yearly_country_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export mean rainfall per country and year, and return the rows ranked wettest first."""
    exported = analysis.export_yearly_rainfall(
        _load_yearly_rainfall(spark, data_dir),
        read_table(spark, data_dir, "countries"),
        resolve_export_path(spark, output_dir, "yearly-rainfall"),
    )
    return rainfall.rank_country_years_by_rainfall(exported)


def export_total_country_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each country's rainfall, summed over all years."""
    return analysis.export_total_rainfall(
        _load_yearly_rainfall(spark, data_dir),
        read_table(spark, data_dir, "countries"),
        resolve_export_path(spark, output_dir, "total-rainfall"),
    )


def export_trimmed_country_rainfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export yearly means, then reload them to export a country ranking without outlier years."""
    output_dir = output_dir or new_scratch_path(spark, "trimmed-rainfall")
    countries = read_table(spark, data_dir, "countries")
    yearly_path = f"{output_dir}/yearly"
    exported = analysis.export_yearly_rainfall(
        _load_yearly_rainfall(spark, data_dir), countries, yearly_path
    )
    reloaded = read_export(spark, yearly_path, exported.schema)
    return analysis.export_trimmed_rainfall(
        reloaded, countries, f"{output_dir}/trimmed"
    )


def rainfall_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the numbered map regions to their total and trimmed mean yearly rainfall."""
    numbered_regions = regions.number_regions(
        read_table(spark, data_dir, "map_regions")
    )
    metrics = rainfall.compute_country_rainfall_metrics(
        _load_yearly_rainfall(spark, data_dir)
    )
    return regions.join_regions(numbered_regions, metrics)


def top_rainfall_regions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top n map regions by total rainfall and by trimmed mean yearly rainfall."""
    region_metrics = checkpoint_dataframe(rainfall_map_table(spark, data_dir))
    top_by_total = regions.get_top_regions(region_metrics, "total_rain", n)
    return top_by_total.union(
        regions.get_top_regions(region_metrics, "mean_yearly_rain", n)
    )


def rainfall_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the country-year means and the trimmed country means."""
    yearly = checkpoint_dataframe(_load_yearly_rainfall(spark, data_dir))
    trimmed = rainfall.compute_trimmed_country_rainfall(yearly)
    yearly_stats = stats.describe_with_quartiles(yearly, "avg_rain", few_values=True)
    trimmed_stats = stats.describe_with_quartiles(
        trimmed, "mean_yearly_rain", few_values=True
    )
    return union_with_label(
        "population", {"yearly": yearly_stats, "trimmed": trimmed_stats}
    )


def rainfall_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of country-year means before (15 bins) and after (20 bins) trimming."""
    yearly = checkpoint_dataframe(_load_yearly_rainfall(spark, data_dir))
    full_hist = stats.compute_histogram(yearly, "avg_rain", bins=15)
    trimmed_hist = stats.compute_histogram(
        rainfall.filter_plausible_years(yearly), "avg_rain", bins=20
    )
    histograms = union_with_label("stage", {"all": full_hist, "trimmed": trimmed_hist})
    return histograms.withColumnRenamed("mean_value", "stage_mean")


def rainfall_outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-years whose mean is null, non-positive, or at or above the upper IQR fence."""
    return rainfall.find_outlier_years(_load_yearly_rainfall(spark, data_dir))


def rainfall_outlier_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify high-outlier country-years by cause: flagged readings, one station or widespread."""
    return rainfall.classify_outlier_causes(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def repeated_rainfall_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim the positive country-year means until none exceeds the upper IQR fence."""
    positive_means = _load_yearly_rainfall(spark, data_dir).filter("avg_rain > 0")
    return stats.trim_outliers_iteratively(positive_means, "avg_rain", few_values=True)


def station_weighted_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rainfall per country and year, weighting stations rather than readings equally."""
    return rainfall.compute_station_weighted_rainfall(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def station_rainfall_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper IQR fence and trimmed mean of each station's positive rainfall readings."""
    return rainfall.compute_station_rainfall_fences(
        read_table(spark, data_dir, "daily")
    )


def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's longest run of consecutive days with less than 1 mm of rain."""
    return extremes.longest_dry_spells(read_table(spark, data_dir, "daily"))


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five consecutive days with the most rain per station and year."""
    return extremes.find_wettest_periods(read_table(spark, data_dir, "daily"), days=5)


def snow_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise snowfall, maximum depth and first and last snow dates per station and winter."""
    return extremes.summarise_snow_seasons(
        *read_tables(spark, data_dir, "daily", "stations")
    )


def _load_yearly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return rainfall.compute_yearly_country_rainfall(
        *read_tables(spark, data_dir, "daily", "stations")
    )
