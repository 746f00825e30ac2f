"""Jobs that produce estimates from sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.climate_zones import assign_climate_zones
from skyledger.models.missing_tmax import predict_tmax
from skyledger.models.next_day_rain import predict_rain
from skyledger.models.suspect_readings import score_readings
from skyledger.operators import sketches
from skyledger.sources.tables import read_table, read_tables


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station-days for each core element, per year and overall."""
    return sketches.estimate_distinct_stations(read_table(spark, data_dir, "daily"))


def approx_element_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each core element's readings per year."""
    return sketches.estimate_element_quantiles(read_table(spark, data_dir, "daily"))


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that account for at least 0.1% of the archive's rows."""
    return sketches.estimate_frequent_stations(read_table(spark, data_dir, "daily"))


def learn_missing_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict TMAX for the days where it is missing, and for all days from 2017 on."""
    return predict_tmax(*read_tables(spark, data_dir, "daily", "stations"))


def learn_next_day_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability of rain one day ahead for each station-day from 2017 on."""
    return predict_rain(*read_tables(spark, data_dir, "daily", "stations"))


def learn_suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each temperature reading from 2017 on is to fail a quality check."""
    return score_readings(*read_tables(spark, data_dir, "daily", "stations"))


def learn_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into six climate zones by their monthly mean temperatures."""
    return assign_climate_zones(read_table(spark, data_dir, "daily"))
