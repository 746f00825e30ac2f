"""Prediction of daily maximum temperature from the daily minimum.

The model predicts the diurnal range. Rain narrows it, a minimum below the weekly average widens
it, and location and season set the baseline. Each station's mean training residual is added as a
bias correction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models.features import (
    COLDEST,
    FIRST_HELD_OUT_YEAR,
    HOTTEST,
    LOCATION_SEASON_FEATURES,
    day_range_window,
    with_day_number,
    with_station_location,
)
from skyledger.models.regression import clip_sql, fit_linear
from skyledger.operators.station_days import station_days
from skyledger.workspace import checkpoint_dataframe

FEATURES = (
    "prcp > 0",
    "prcp IS NULL",
    "log1p(greatest(prcp, 0))",
    clip_sql("tmin - usual_tmin", -100, 100),
    *LOCATION_SEASON_FEATURES,
)

# A negative range or one above this limit indicates a bad reading; exclude it from training.
MAX_DIURNAL_RANGE = 400

# Shrink each station's bias correction as if it had this many extra days with zero residual.
PRIOR_DAYS = 5


def predict_tmax(
    daily: DataFrame,
    stations: DataFrame,
    first_held_out_year: int = FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Return ``predicted_tmax`` for every non-training day that has a TMIN value.

    Training days have a TMAX value and precede ``first_held_out_year``. Held-out values are
    returned in ``tmax`` for evaluation only and never affect the model.
    """
    days = station_days(daily, ["TMIN", "TMAX", "PRCP"]).filter("tmin IS NOT NULL")
    valid_tmin = F.when(F.col("tmin").between(COLDEST, HOTTEST), F.col("tmin"))
    days = with_day_number(days).withColumns(
        {
            "usual_tmin": F.avg(valid_tmin).over(day_range_window(-3, 3)),
            "is_training": F.isnotnull("tmax")
            & (F.year("obs_date") < first_held_out_year),
        }
    )
    days = checkpoint_dataframe(with_station_location(days, stations))

    training = days.filter(
        f"is_training AND tmax - tmin BETWEEN 0 AND {MAX_DIURNAL_RANGE}"
    )
    predicted_range = fit_linear(training, FEATURES, "tmax - tmin")
    residual = F.expr("tmax - tmin") - predicted_range
    corrections = training.groupBy("station_id").agg(
        (F.sum(residual) / (F.count("*") + PRIOR_DAYS)).alias("correction")
    )
    base_tmin = F.coalesce(valid_tmin, "usual_tmin", "tmin")
    prediction = base_tmin + predicted_range + F.coalesce("correction", F.lit(0.0))
    return (
        days.filter("NOT is_training")
        .join(corrections, "station_id", "left")
        .select(
            "station_id", "obs_date", "tmin", "tmax", prediction.alias("predicted_tmax")
        )
    )
