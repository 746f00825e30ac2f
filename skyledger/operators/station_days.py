"""Aggregate raw readings to one quality-controlled value per station, day and element.

Map-side partial aggregation removes the archive's skew before the shuffle: however often a
station reports, it ends up with one row per calendar day. Windows and joins on a station's days
are therefore bounded by the number of days rather than the size of the archive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date, is_valid_date
from skyledger.operators.columns import filter_elements
from skyledger.schemas import CORE_ELEMENTS

# A wet day has at least 1 mm of precipitation.
WET_DAY_THRESHOLD = 10

MAX_DAYS_PER_MONTH = 31

# The days of a year are stored as a bitmap of six 61-bit words.
_WORDS, _DAYS_PER_WORD = 6, 61


def get_valid_readings(
    daily: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Return the readings of ``elements`` that have a station ID, a valid date and a value."""
    non_null = filter_elements(daily, elements).filter(
        "station_id IS NOT NULL AND element_value IS NOT NULL"
    )
    return non_null.filter(is_valid_date()).select(
        "station_id",
        parse_date().alias("obs_date"),
        "element",
        "element_value",
        "quality_flag",
    )


def get_qc_passed_readings(
    daily: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Return the rows of :func:`get_valid_readings` that have no quality flag."""
    return get_valid_readings(daily.filter("quality_flag IS NULL"), elements).drop(
        "quality_flag"
    )


def station_days(
    daily: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Pivot to one row per ``station_id`` and ``obs_date``, with a lower-case column per element.

    The daily value is the minimum QC-passed reading for TMIN and the maximum for other elements.
    """
    aggregates = []
    for element in elements:
        agg_func = F.min if element == "TMIN" else F.max
        reading = F.when(F.col("element") == element, F.col("element_value"))
        aggregates.append(agg_func(reading).alias(element.lower()))
    return (
        get_qc_passed_readings(daily, elements)
        .groupBy("station_id", "obs_date")
        .agg(*aggregates)
    )


def collect_daily_max_array(value_expr: str) -> Column:
    """Aggregate a month into an array of each day's maximum ``value_expr``, null where missing."""
    day_exprs = [
        f"max(if(day(obs_date) = {day + 1}, {value_expr}, NULL))"
        for day in range(MAX_DAYS_PER_MONTH)
    ]
    return F.expr(f"array({', '.join(day_exprs)})")


def build_station_day_table(daily: DataFrame) -> DataFrame:
    """Return all core elements per station-day, flagging days where TMIN exceeds TMAX."""
    return station_days(daily, ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]).selectExpr(
        "*", "tmax - tmin AS temp_range", "coalesce(tmax < tmin, false) AS is_inverted"
    )


def summarize_station_months(daily: DataFrame) -> DataFrame:
    """Summarize days reported, temperatures, rainfall, and wet and frost days per station-month."""
    return (
        station_days(daily, ["TMAX", "TMIN", "PRCP"])
        .groupBy(
            "station_id",
            F.year("obs_date").alias("year"),
            F.month("obs_date").alias("month"),
        )
        .agg(
            F.expr("int(count(tmax)) AS tmax_days"),
            F.expr("int(count(tmin)) AS tmin_days"),
            F.expr("int(count(prcp)) AS rain_days"),
            F.expr("avg(tmax) AS avg_tmax"),
            F.expr("max(tmax) AS highest_tmax"),
            F.expr("avg(tmin) AS avg_tmin"),
            F.expr("min(tmin) AS lowest_tmin"),
            F.expr("sum(prcp) AS total_rain"),
            F.expr(f"int(count_if(prcp >= {WET_DAY_THRESHOLD})) AS wet_days"),
            F.expr("int(count_if(tmin < 0)) AS frost_days"),
        )
    )


def compute_yearly_station_rainfall(daily: DataFrame) -> DataFrame:
    """Compute ``rain_days``, ``total_rain`` and daily ``mean_rain`` per station and year."""
    return (
        station_days(daily, ["PRCP"])
        .groupBy("station_id", F.year("obs_date").alias("year"))
        .agg(F.count("*").alias("rain_days"), F.sum("prcp").alias("total_rain"))
        .withColumn("mean_rain", F.expr("total_rain / rain_days"))
    )


def record_completeness(daily: DataFrame) -> DataFrame:
    """Compute the fraction of days reported and the longest gap per station, core element and year.

    Each task aggregates its readings into a 366-bit bitmap per group, so only the bitmaps are
    shuffled and no sort is needed. Days before the first and after the last report count as gaps.
    """
    reported_days = get_qc_passed_readings(daily).selectExpr(
        "station_id",
        "element",
        "year(obs_date) AS year",
        "dayofyear(obs_date) - 1 AS day",
    )
    day_mask = f"shiftleft(1L, day % {_DAYS_PER_WORD})"
    words = [
        f"bit_or(if(day div {_DAYS_PER_WORD} = {index}, {day_mask}, 0))"
        for index in range(_WORDS)
    ]
    bit_strings = [
        f"rpad(reverse(bin({word})), {_DAYS_PER_WORD}, '0')" for word in words
    ]
    bitmaps = reported_days.groupBy("station_id", "element", "year").agg(
        F.expr(
            f"{' + '.join(f'bit_count({word})' for word in words)} AS days_reported"
        ),
        F.expr(f"concat({', '.join(bit_strings)}) AS calendar"),
    )
    return bitmaps.withColumn(
        "days", F.expr("dayofyear(make_date(year, 12, 31))")
    ).selectExpr(
        "station_id",
        "element",
        "year",
        "days_reported",
        "days_reported / days AS completeness",
        "length(array_max(split(left(calendar, days), '1'))) AS longest_gap",
    )
