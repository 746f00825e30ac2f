"""Next-day rain probability per station, using only data available through the previous day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.models.features import (
    FIRST_HELD_OUT_YEAR,
    LOCATION_SEASON_FEATURES,
    with_station_location,
)
from skyledger.models.regression import fit_logistic
from skyledger.operators.station_days import station_days
from skyledger.workspace import checkpoint_dataframe

FEATURES = (
    "last_rain > 0",
    "log1p(greatest(last_rain, 0))",
    "rain_before_last > 0",
    # The station's wet-day rate to date, smoothed toward a prior of 1/3 for short histories.
    "(earlier_wet_days + 10) / (earlier_days + 30)",
    *LOCATION_SEASON_FEATURES,
)


def predict_rain(
    daily: DataFrame,
    stations: DataFrame,
    first_held_out_year: int = FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Return ``rain_probability`` and the ``is_wet`` label from ``first_held_out_year`` onward.

    A day is included only if the station has a precipitation reading for it and the previous day.
    """
    station_window = Window.partitionBy("station_id").orderBy("obs_date")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    is_wet = F.col("prcp") > 0
    days = station_days(daily, ["PRCP"]).select(
        "station_id",
        "obs_date",
        is_wet.alias("is_wet"),
        F.lag("obs_date").over(station_window).alias("last_date"),
        F.lag("prcp").over(station_window).alias("last_rain"),
        F.lag("prcp", 2).over(station_window).alias("rain_before_last"),
        F.count("*").over(preceding_window).alias("earlier_days"),
        F.count_if(is_wet).over(preceding_window).alias("earlier_wet_days"),
    )
    examples = checkpoint_dataframe(
        with_station_location(days.filter("last_date = obs_date - 1"), stations)
    )

    is_training = F.year("obs_date") < first_held_out_year
    probability = fit_logistic(examples.filter(is_training), FEATURES, "is_wet")
    return examples.filter(~is_training).select(
        "station_id", "obs_date", "is_wet", probability.alias("rain_probability")
    )
