"""Temperature seasonality, anomalies and trends, in tenths of a degree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.station_days import station_days
from skyledger.schemas import TEMPERATURE_ELEMENTS

# Day of year as a phase angle in the annual cycle, in radians.
SEASON_ANGLE_SQL = "2 * pi() * dayofyear(obs_date) / 365.25D"


def compute_monthly_mean_temperatures(daily: DataFrame) -> DataFrame:
    """Compute ``mean_temp`` and ``num_days`` per station, year and month.

    Daily temperature is the midpoint of TMIN and TMAX; days missing either are excluded.
    """
    return (
        station_days(daily, TEMPERATURE_ELEMENTS)
        .filter("tmin IS NOT NULL AND tmax IS NOT NULL")
        .groupBy(
            "station_id",
            F.year("obs_date").alias("year"),
            F.month("obs_date").alias("month"),
        )
        .agg(
            F.expr("avg((tmax + tmin) / 2) AS mean_temp"),
            F.expr("count(*) AS num_days"),
        )
    )


def compute_monthly_anomalies(monthly: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute each month's ``anomaly`` relative to the station's normal for that calendar month.

    A normal requires at least ``min_years`` years of data; months without one are dropped.
    """
    month_window = Window.partitionBy("station_id", "month")
    return (
        monthly.withColumn(
            "anomaly", F.col("mean_temp") - F.avg("mean_temp").over(month_window)
        )
        .withColumn("years", F.count("*").over(month_window))
        .filter(F.col("years") >= min_years)
        .select("station_id", "year", "month", "anomaly")
    )


def compute_anomaly_grid(
    anomalies: DataFrame, stations: DataFrame, degrees: int = 5
) -> DataFrame:
    """Compute the mean anomaly per year and grid cell, keyed by the cell's southwest corner."""
    cells = stations.dropna(subset=["latitude", "longitude"]).select(
        "station_id",
        (F.floor(F.col("latitude") / degrees) * degrees).cast("int").alias("cell_lat"),
        (F.floor(F.col("longitude") / degrees) * degrees).cast("int").alias("cell_lon"),
    )
    station_years = anomalies.groupBy("station_id", "year").agg(
        F.count("*").alias("months"), F.sum("anomaly").alias("total")
    )
    return (
        station_years.join(cells, "station_id")
        .groupBy("cell_lat", "cell_lon", "year")
        .agg(
            F.expr("count(*) AS num_stations"),
            F.expr("sum(months) AS num_months"),
            F.expr("sum(total) / sum(months) AS avg_anomaly"),
        )
    )


def fit_station_trends(anomalies: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares trend per decade for stations with at least ``min_months`` anomalies."""
    trends = anomalies.groupBy("station_id").agg(
        F.count("*").alias("num_months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (10 * F.regr_slope("anomaly", "year")).alias("trend_per_decade"),
    )
    return trends.filter(F.col("num_months") >= min_months)


def seasonal_cycles(daily: DataFrame, min_months: int = 9) -> DataFrame:
    """Apply :func:`fit_annual_harmonic` separately to each station's daily TMIN and TMAX."""
    days = station_days(daily, TEMPERATURE_ELEMENTS).selectExpr(
        "station_id",
        "month(obs_date) AS month",
        f"{SEASON_ANGLE_SQL} AS angle",
        "stack(2, 'TMIN', tmin, 'TMAX', tmax) AS (element, value)",
    )
    fits = fit_annual_harmonic(
        days.filter("value IS NOT NULL"), ["station_id", "element"], min_months
    )
    return fits.withColumnRenamed("num_values", "num_days")


def fit_annual_harmonic(
    points: DataFrame, series_keys: Sequence[str], min_months: int = 9
) -> DataFrame:
    """Fit ``value = base_level + cos_term * cos(angle) + sin_term * sin(angle)`` to each series.

    Series with fewer than ``min_months`` distinct ``month`` values are dropped. A single
    aggregation computes the means and covariances, which give the least-squares solution and its
    ``rmse`` in closed form.
    """
    terms = points.selectExpr(
        *series_keys, "month", "cos(angle) AS c", "sin(angle) AS s", "value AS v"
    )
    moments = terms.groupBy(*series_keys).agg(
        F.expr("count(*) AS num_values"),
        F.expr("bit_count(bit_or(shiftleft(1, month))) AS months"),
        *[F.expr(f"avg({name}) AS mean_{name}") for name in ("c", "s", "v")],
        *[F.expr(f"var_pop({name}) AS {name}{name}") for name in ("c", "s", "v")],
        *[F.expr(f"covar_pop({a}, {b}) AS {a}{b}") for a, b in ("cs", "cv", "sv")],
    )
    fitted = moments.filter(F.col("months") >= min_months).selectExpr(
        "*",
        "try_divide(cv * ss - sv * cs, cc * ss - cs * cs) AS cos_term",
        "try_divide(sv * cc - cv * cs, cc * ss - cs * cs) AS sin_term",
    )
    return fitted.selectExpr(
        *series_keys,
        "num_values",
        "mean_v - cos_term * mean_c - sin_term * mean_s AS base_level",
        "cos_term",
        "sin_term",
        "sqrt(greatest(vv - cos_term * cv - sin_term * sv, 0)) AS rmse",
    )
