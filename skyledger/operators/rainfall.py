"""Rainfall aggregates by country, in tenths of a millimetre.

The country aggregates use raw data, including duplicate, flagged and negative readings. Readings
from unknown stations are grouped under a null country, and those with an unparseable date under
a null year. The country-year table stays small regardless of the size of the archive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.columns import filter_elements, with_year
from skyledger.operators.enrichment import get_station_countries
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import quantile, with_row_position
from skyledger.operators.station_days import compute_yearly_station_rainfall
from skyledger.operators.stats import (
    QUARTILES,
    compute_iqr_upper_fence,
    trim_outliers,
    upper_fence,
)
from skyledger.workspace import checkpoint_dataframe

# Default outlier threshold for a yearly mean: Q3 + 1 * IQR over all country-years in the
# worldwide archive up to 2017.
DEFAULT_UPPER_BOUND = 77.0


def rainfall_observations(daily: DataFrame, enriched_stations: DataFrame) -> DataFrame:
    """Return every PRCP reading with its year, country and station's first year of record."""
    readings = _get_rainfall_readings(daily).select(
        "station_id", "year", "element_value"
    )
    station_details = enriched_stations.select(
        "station_id", "country_name", "country_code", "first_year"
    )
    return join_lookup(readings, station_details, ["station_id"])


def compute_yearly_country_rainfall(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute ``num_values``, ``total_rain`` and ``avg_rain`` per year and country.

    Readings are pre-aggregated by station and year before the join to the station table, so raw
    rows are never shuffled and high-volume stations do not skew the join.
    """
    return merge_rainfall_aggregates(_aggregate_by_station_year(daily, stations))


def merge_rainfall_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial counts and sums into the output of :func:`compute_yearly_country_rainfall`."""
    return (
        partial_aggregates.groupBy("year", "country_code")
        .agg(
            F.sum("num_values").alias("num_values"),
            F.sum("total_rain").alias("total_rain"),
        )
        .withColumn("avg_rain", F.try_divide("total_rain", "num_values"))
    )


def compute_total_country_rainfall(yearly: DataFrame) -> DataFrame:
    """Sum each country's rainfall over all years."""
    return yearly.groupBy("country_code").agg(F.sum("total_rain").alias("total_rain"))


def rank_country_years_by_rainfall(
    yearly: DataFrame, n: int | None = None
) -> DataFrame:
    """Sort country-years by descending ``avg_rain``, add ``rain_rank`` and keep the top ``n``.

    All rows are returned if ``n`` is None.
    """
    wettest_first = F.desc_nulls_last("avg_rain")
    rank = F.when(F.isnotnull("avg_rain"), F.rank().over(Window.orderBy(wettest_first)))
    ranked = yearly.withColumn("rain_rank", rank).orderBy(
        wettest_first, "year", "country_code"
    )
    return ranked if n is None else ranked.limit(n)


def filter_plausible_years(
    yearly: DataFrame, lower: float = 0, upper: float | None = DEFAULT_UPPER_BOUND
) -> DataFrame:
    """Keep the country-years whose ``avg_rain`` is strictly between the bounds.

    If ``upper`` is None, the upper bound is computed from the data.
    """
    return trim_outliers(yearly, "avg_rain", lower, upper)


def compute_trimmed_country_rainfall(
    yearly: DataFrame, lower: float = 0, upper: float | None = DEFAULT_UPPER_BOUND
) -> DataFrame:
    """Compute each country's unweighted yearly mean after :func:`filter_plausible_years`."""
    return (
        filter_plausible_years(yearly, lower, upper)
        .groupBy("country_code")
        .agg(
            F.avg("avg_rain").alias("mean_yearly_rain"), F.count("*").alias("num_years")
        )
    )


def compute_country_rainfall_metrics(yearly: DataFrame) -> DataFrame:
    """Compute ``total_rain`` and the trimmed ``mean_yearly_rain`` per non-null country."""
    yearly = checkpoint_dataframe(yearly.filter("country_code IS NOT NULL"))
    trimmed = compute_trimmed_country_rainfall(yearly).drop("num_years")
    return compute_total_country_rainfall(yearly).join(trimmed, "country_code", "left")


def find_outlier_years(yearly: DataFrame, k: float = 1.0) -> DataFrame:
    """Return the country-years dropped by trimming at the data's IQR fence, with a ``reason``."""
    yearly = checkpoint_dataframe(yearly.select("year", "country_code", "avg_rain"))
    fence = (
        compute_iqr_upper_fence(yearly, "avg_rain", k, few_values=True)
        .first()
        .upper_fence
    )
    reason = F.expr("""
        CASE WHEN avg_rain IS NULL THEN 'empty'
             WHEN avg_rain <= 0 THEN 'low'
             WHEN avg_rain >= upper_fence THEN 'high'
        END""")
    return (
        yearly.withColumn("upper_fence", F.lit(fence).cast("double"))
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def classify_outlier_causes(
    daily: DataFrame, stations: DataFrame, k: float = 1.0
) -> DataFrame:
    """Classify the cause of each high outlier from :func:`find_outlier_years`.

    ``cause`` is the first exclusion that brings the mean below the fence: ``flagged_readings``,
    or ``one_station`` (the station with the most rainfall in excess of the fence). Otherwise it
    is ``widespread``, or ``only_station`` if the country has a single reporting station.
    """
    unflagged_value = F.when(F.isnull("quality_flag"), F.col("element_value"))
    unflagged_aggs = F.count(unflagged_value).alias("unflagged_values"), F.sum(
        unflagged_value
    ).alias("unflagged_rain")
    station_years = checkpoint_dataframe(
        _aggregate_by_station_year(daily, stations, *unflagged_aggs)
    )
    high_outliers = find_outlier_years(
        merge_rainfall_aggregates(station_years), k
    ).filter("reason = 'high'")
    # A struct key makes the join null-safe. The broadcast has at most one row per country-year.
    join_key = F.struct("year", "country_code").alias("group")
    fences = F.broadcast(high_outliers.select(join_key, "avg_rain", "upper_fence"))
    worst_station_sql = (
        "min_by(struct(station_id, num_values, total_rain),"
        " struct(num_values * upper_fence - total_rain, station_id))"
    )
    adjusted_means = (
        station_years.filter("num_values > 0")
        .select(join_key, "*")
        .join(fences, "group")
        .groupBy("year", "country_code", "avg_rain", "upper_fence")
        .agg(
            F.expr(
                "try_divide(sum(unflagged_rain), sum(unflagged_values)) AS avg_unflagged"
            ),
            F.expr(f"{worst_station_sql}.station_id AS worst_station_id"),
            F.expr(
                f"try_divide(sum(total_rain) - {worst_station_sql}.total_rain,"
                f" sum(num_values) - {worst_station_sql}.num_values) AS avg_without_worst"
            ),
        )
    )
    return adjusted_means.selectExpr(
        "*",
        """CASE WHEN avg_unflagged IS NULL OR avg_unflagged < upper_fence THEN 'flagged_readings'
                WHEN avg_without_worst IS NULL THEN 'only_station'
                WHEN avg_without_worst < upper_fence THEN 'one_station'
                ELSE 'widespread'
           END AS cause""",
    )


def compute_station_weighted_rainfall(
    daily: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute yearly country rainfall from validated station-days, weighting stations equally."""
    group_keys = ["country_code", "year"]
    station_years = compute_yearly_station_rainfall(daily).join(
        get_station_countries(stations), "station_id"
    )
    return (
        with_row_position(station_years.drop("station_id"), group_keys, ["mean_rain"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("num_stations"),
            F.sum("rain_days").alias("num_days"),
            F.avg("mean_rain").alias("station_avg_rain"),
            quantile("mean_rain", 0.5).alias("station_median_rain"),
            F.expr("sum(total_rain) / sum(rain_days) AS day_avg_rain"),
        )
    )


def compute_station_rainfall_fences(daily: DataFrame, k: float = 1.0) -> DataFrame:
    """Compute exact quartiles, upper fence and trimmed mean of each station's positive readings.

    Readings are first counted by value, reducing a high-volume station to its distinct values.
    """
    wet_readings = filter_elements(daily, ["PRCP"]).filter(
        "station_id IS NOT NULL AND element_value > 0"
    )
    value_counts = checkpoint_dataframe(
        wet_readings.groupBy("station_id", "element_value").agg(
            F.count("*").alias("copies")
        )
    )
    quartiles = [
        quantile("element_value", probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    fences = (
        with_row_position(
            value_counts, ["station_id"], ["element_value"], copies="copies"
        )
        .groupBy("station_id")
        .agg(F.sum("copies").alias("num_values"), *quartiles)
        .select("*", upper_fence(k))
    )
    return (
        join_lookup(value_counts, fences, ["station_id"], "inner")
        .withColumn("kept", F.expr("if(element_value < upper_fence, copies, 0)"))
        .groupBy(*fences.columns)
        .agg(
            F.expr("sum(kept) AS num_kept"),
            F.expr("try_divide(sum(kept * element_value), sum(kept)) AS trimmed_mean"),
        )
    )


def _get_rainfall_readings(daily: DataFrame) -> DataFrame:
    return with_year(filter_elements(daily, ["PRCP"]))


def _aggregate_by_station_year(
    daily: DataFrame, stations: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the count, sum and ``extra_aggs`` per station and year, then add the country."""
    return (
        _get_rainfall_readings(daily)
        .groupBy("station_id", "year")
        .agg(
            F.count("element_value").alias("num_values"),
            F.sum("element_value").alias("total_rain"),
            *extra_aggs,
        )
        .join(get_station_countries(stations), "station_id", "left")
    )
