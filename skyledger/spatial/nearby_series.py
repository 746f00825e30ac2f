"""Impute missing temperatures and cross-check instruments using nearby stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sphere import AXES
from skyledger.operators.joins import join_lookup
from skyledger.operators.station_days import (
    MAX_DAYS_PER_MONTH,
    collect_daily_max_array,
    station_days,
    get_qc_passed_readings,
)
from skyledger.schemas import TEMPERATURE_ELEMENTS
from skyledger.spatial.grid import (
    pairs_within,
    select_station_points,
    add_column_suffix,
)
from skyledger.workspace import checkpoint_dataframe


def fill_tmax_from_neighbours(
    daily: DataFrame, stations: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Impute TMAX for station-days that have a QC-passed TMIN but no QC-passed TMAX.

    ``estimated_tmax`` is TMIN plus the mean same-day temperature range of the donor stations within
    the radius, weighted by inverse distance (minimum 1 km). It is null if there are no donors.

    The join key is grid cell and date, so each gap matches only neighbours that reported that day.
    """
    days = checkpoint_dataframe(
        station_days(daily, TEMPERATURE_ELEMENTS)
        .filter("tmin IS NOT NULL")
        .join(select_station_points(stations), "station_id", "left")
    )
    gaps = days.filter("tmax IS NULL").withColumnsRenamed(
        {axis: f"{axis}1" for axis in AXES}
    )
    join_keys = ["obs_date", *[f"{axis}1" for axis in AXES]]
    donors = days.selectExpr(
        "obs_date",
        *[f"{axis} AS {axis}2" for axis in AXES],
        "tmax - tmin AS temp_range",
    ).dropna()
    temp_ranges = (
        pairs_within(
            gaps.select(*join_keys).dropna().distinct(),
            donors,
            radius_km,
            on=["obs_date"],
        )
        .withColumn("weight", F.expr("1 / greatest(distance, 1)"))
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS num_donors"),
            F.expr("sum(weight * temp_range) / sum(weight) AS temp_range"),
        )
    )
    return join_lookup(gaps, temp_ranges, join_keys).selectExpr(
        "station_id",
        "obs_date",
        "tmin",
        "coalesce(num_donors, 0) AS num_donors",
        "tmin + temp_range AS estimated_tmax",
    )


def compute_pair_temperature_correlation(
    daily: DataFrame, stations: DataFrame, radius_km: float = 25.0, min_days: int = 30
) -> DataFrame:
    """Compute the mean TMAX difference and correlation for station pairs within a radius.

    A pair needs ``min_days`` common days. The correlation is null if either series is constant.

    Each station with enough days is packed into one row, bounded in size by its date range, so each
    pair is joined once. Common days are counted with bitmasks; only qualifying pairs are exploded.
    """
    series = checkpoint_dataframe(
        _build_tmax_series(daily, min_days).join(
            select_station_points(stations), "station_id"
        )
    )
    common_months = """filter(
        map_values(map_zip_with(
            map_from_entries(months1), map_from_entries(months2), (month, a, b) -> struct(
                bit_count(a.mask & b.mask) AS days, a.tmax AS tmax1, b.tmax AS tmax2))),
        month -> month.days > 0)"""
    common_days = (
        pairs_within(
            add_column_suffix(series, "1"), add_column_suffix(series, "2"), radius_km
        )
        .filter("station_id1 < station_id2")
        .selectExpr(
            "station_id1",
            "station_id2",
            "distance",
            f"explode(array({common_months})) months",
        )
        .filter(f"reduce(months.days, 0, (sum, days) -> sum + days) >= {min_days}")
        .selectExpr("* EXCEPT (months)", "inline(months)")
        .selectExpr("*", f"explode(sequence(0, {MAX_DAYS_PER_MONTH - 1})) AS day")
        .selectExpr(
            "station_id1",
            "station_id2",
            "distance",
            "tmax1[day] AS a",
            "tmax2[day] AS b",
        )
        .dropna()
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return common_days.groupBy("station_id1", "station_id2").agg(
        F.expr("max(distance) AS distance"),
        F.expr("count(*) AS num_days"),
        F.expr("avg(a - b) AS mean_difference"),
        F.expr(
            f"if(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS correlation"
        ),
    )


def _build_tmax_series(daily: DataFrame, min_days: int) -> DataFrame:
    """Return a ``months`` array for each station with at least ``min_days`` days of data.

    Each entry holds the month's QC-passed TMAX values and a bitmask of the days present.
    """
    return (
        get_qc_passed_readings(daily, ["TMAX"])
        .groupBy("station_id", F.trunc("obs_date", "month").alias("month"))
        .agg(
            collect_daily_max_array("element_value").alias("tmax"),
            F.expr("bit_or(shiftleft(1L, day(obs_date))) AS mask"),
        )
        .groupBy("station_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month, struct(mask, tmax)))) AS months"
            ),
            F.expr("sum(bit_count(mask)) AS num_days"),
        )
        .filter(F.col("num_days") >= min_days)
        .drop("num_days")
    )
