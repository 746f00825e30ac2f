"""Extreme weather events per station: dry spells, heavy rainfall, heat waves and snow.

All operators use validated station-days. A missing day ends a spell; a year boundary does not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.station_days import WET_DAY_THRESHOLD, station_days


def longest_dry_spells(daily: DataFrame) -> DataFrame:
    """Return each station's longest dry spell (earliest on a tie) and its dry spell count."""
    spells = _find_consecutive_runs(
        station_days(daily, ["PRCP"]).filter(F.col("prcp") < WET_DAY_THRESHOLD)
    )
    longest = F.expr(
        "min_by(struct(start_date, end_date, num_days), struct(-num_days, start_date)) AS longest"
    )
    return (
        spells.groupBy("station_id")
        .agg(longest, F.count("*").alias("num_spells"))
        .select("station_id", "longest.*", "num_spells")
    )


def find_wettest_periods(daily: DataFrame, days: int = 5) -> DataFrame:
    """Return the wettest gap-free rolling window of ``days`` days per station and end year."""
    date_window = Window.partitionBy("station_id").orderBy("obs_date")
    periods = (
        station_days(daily, ["PRCP"])
        .select(
            "station_id",
            F.lag("obs_date", days - 1).over(date_window).alias("start_date"),
            F.col("obs_date").alias("end_date"),
            F.sum("prcp")
            .over(date_window.rowsBetween(1 - days, 0))
            .alias("total_rain"),
        )
        .filter(F.datediff("end_date", "start_date") == days - 1)
    )
    return periods.groupBy("station_id", F.year("end_date").alias("year")).agg(
        F.expr("min_by(end_date, struct(-total_rain, end_date)) AS end_date"),
        F.expr("max(total_rain) AS total_rain"),
    )


def heat_waves(daily: DataFrame, percentile: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` days with TMAX strictly above the station's threshold.

    The threshold is the nearest-rank percentile: the lowest TMAX with at least ``percentile``
    percent of the station's days at or below it.
    """
    station_window = Window.partitionBy("station_id")
    # Use integer arithmetic, because a fraction such as 0.9 is not exact in floating point.
    reaches_percentile = F.expr(f"100L * position >= {int(percentile)} * days")
    hot_days = (
        station_days(daily, ["TMAX"])
        .withColumn("position", F.row_number().over(station_window.orderBy("tmax")))
        .withColumn("days", F.count("*").over(station_window))
        .withColumn(
            "threshold",
            F.min(F.when(reaches_percentile, F.col("tmax"))).over(station_window),
        )
        .filter("tmax > threshold")
    )
    hot_spells = _find_consecutive_runs(
        hot_days,
        F.max("threshold").alias("threshold"),
        F.max("tmax").alias("peak_tmax"),
    )
    return hot_spells.filter(F.col("num_days") >= min_days)


def summarise_snow_seasons(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate snowfall and snow depth, in millimetres, per station and winter with snow.

    In the northern hemisphere, ``winter`` runs from July to June and is labelled with its end
    year. In the southern hemisphere it is the calendar year. Stations without a latitude default
    to the northern hemisphere.
    """
    ends_next_year = "month(obs_date) >= 7 AND coalesce(latitude, 0) >= 0"
    is_snowy = "snow > 0 OR snwd > 0"
    return (
        station_days(daily, ["SNOW", "SNWD"])
        .join(stations.select("station_id", "latitude"), "station_id", "left")
        .groupBy(
            "station_id", F.expr(f"year(obs_date) + int({ends_next_year}) AS winter")
        )
        .agg(
            F.expr("count(*) AS days_reported"),
            F.expr("count_if(snow > 0) AS snowfall_days"),
            F.expr("count_if(snwd > 0) AS cover_days"),
            F.expr("sum(snow) FILTER (WHERE snow >= 0) AS total_snowfall"),
            F.expr("max(snwd) FILTER (WHERE snwd >= 0) AS max_depth"),
            F.expr(f"min(obs_date) FILTER (WHERE {is_snowy}) AS first_snow_date"),
            F.expr(f"max(obs_date) FILTER (WHERE {is_snowy}) AS last_snow_date"),
        )
        .filter("first_snow_date IS NOT NULL")
    )


def _find_consecutive_runs(days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group consecutive days into runs by date minus row number (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        days.withColumn("run", F.unix_date("obs_date") - row_number)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("num_days"),
            *extra_aggs,
        )
        .drop("run")
    )
