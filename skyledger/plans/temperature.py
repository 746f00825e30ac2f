"""Temperature jobs: per-country time series, station climatology and long-term trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import climate, extremes, station_days, temperature
from skyledger.operators.year_offsets import estimate_year_offsets
from skyledger.sources import exports
from skyledger.sources.tables import rebalance_by, read_table, read_tables
from skyledger.workspace import measured_snapshot, new_scratch_path


def export_country_temperatures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = "NZ",
) -> DataFrame:
    """Export a country's TMIN and TMAX readings to CSV and validate the exported row count."""
    output_dir = exports.resolve_export_path(spark, output_dir, "temperatures")
    temps, metrics = measured_snapshot(
        _load_country_temperatures(spark, data_dir, country), rows=F.count("*")
    )
    exports.write_csv(temps, output_dir)
    exports.check_row_count(spark, output_dir, metrics["rows"])
    return temps


def station_temperature_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = "NZ",
    one_file: bool = True,
) -> DataFrame:
    """Export a country's temperatures and reload them as numbered time series for plotting."""
    output_dir = exports.resolve_export_path(spark, output_dir, "temperature-series")
    temps = _load_country_temperatures(spark, data_dir, country)
    temps, metrics = measured_snapshot(
        temps, breaks=F.count_if(exports.has_line_break(temps))
    )
    exports.write_ordered_csv(temps, output_dir, one_file=one_file)
    reloaded = exports.read_export(
        spark, output_dir, temps.schema, line_breaks=metrics["breaks"] > 0
    )
    return temperature.build_station_series(reloaded)


def yearly_mean_temperature(
    spark: SparkSession, data_dir: str, country: str = "NZ"
) -> DataFrame:
    """Average a country's temperature readings per year."""
    return temperature.yearly_mean_temperature(
        _load_country_temperatures(spark, data_dir, country)
    )


def daily_mean_temperature(
    spark: SparkSession, data_dir: str, country: str = "NZ"
) -> DataFrame:
    """Compute a country's mean TMIN and mean TMAX per day."""
    return temperature.daily_mean_temperature(
        _load_country_temperatures(spark, data_dir, country)
    )


def station_day_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the five core elements by station and day, and write Parquet partitioned by year."""
    output_dir = output_dir or new_scratch_path(spark, "station-days")
    days = station_days.build_station_day_table(read_table(spark, data_dir, "daily"))
    by_year = rebalance_by(days.withColumn("year", F.year("obs_date")), "year")
    by_year.write.partitionBy("year").parquet(output_dir)
    return spark.read.schema(by_year.schema).parquet(output_dir).drop("year")


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean and extreme temperatures, rain, wet and frost days by station and month."""
    return station_days.summarize_station_months(read_table(spark, data_dir, "daily"))


def temperature_anomaly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature anomaly per year and five-degree grid cell."""
    anomalies = climate.compute_monthly_anomalies(_load_monthly_means(spark, data_dir))
    return climate.compute_anomaly_grid(
        anomalies, read_table(spark, data_dir, "stations")
    )


def station_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend, in change per decade, to each station's monthly anomalies."""
    return climate.fit_station_trends(
        climate.compute_monthly_anomalies(_load_monthly_means(spark, data_dir))
    )


def station_adjusted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's global temperature offset, adjusted for station network changes."""
    return estimate_year_offsets(_load_monthly_means(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days above the station's 90th percentile of TMAX."""
    return extremes.heat_waves(read_table(spark, data_dir, "daily"))


def fit_seasonal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual sinusoid to each station's TMIN and TMAX separately."""
    return climate.seasonal_cycles(read_table(spark, data_dir, "daily"))


def _load_country_temperatures(
    spark: SparkSession, data_dir: str, country: str
) -> DataFrame:
    daily, stations = read_tables(spark, data_dir, "daily", "stations")
    return temperature.get_country_temperatures(daily, stations, country)


def _load_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.compute_monthly_mean_temperatures(
        read_table(spark, data_dir, "daily")
    )
