"""Anomaly scoring for new temperature readings, trained on historical quality flags.

A reading is suspect if it deviates strongly from the surrounding days, puts TMIN above TMAX for
the same day, or falls outside the range of temperatures ever recorded on Earth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.models.features import (
    COLDEST,
    FIRST_HELD_OUT_YEAR,
    HOTTEST,
    day_range_window,
    with_day_number,
    with_station_location,
)
from skyledger.models.regression import clip_sql, fit_logistic
from skyledger.operators.joins import spread_join
from skyledger.operators.station_days import get_valid_readings
from skyledger.schemas import TEMPERATURE_ELEMENTS
from skyledger.workspace import checkpoint_dataframe

FEATURES = (
    clip_sql("abs(departure)", 0, 300),
    # Real weather shifts TMIN and TMAX together, whereas a faulty reading affects only one.
    clip_sql("abs(departure) - abs(other_departure)", -300, 300),
    "temp_range < 0",
    f"element_value NOT BETWEEN {COLDEST} AND {HOTTEST}",
    # Day-to-day temperature variability increases toward the poles.
    "abs(latitude)",
)


def score_readings(
    daily: DataFrame,
    stations: DataFrame,
    first_held_out_year: int = FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Return a ``suspicion`` score from 0 to 1 for each distinct held-out TMIN or TMAX reading.

    Readings from ``first_held_out_year`` onward are held out. Their quality flags are returned in
    ``is_flagged`` for evaluation only and never affect the model.
    """
    day_key = ["station_id", "obs_date"]
    readings = checkpoint_dataframe(
        get_valid_readings(daily, TEMPERATURE_ELEMENTS)
        .groupBy(*day_key, "element", "element_value")
        .agg(F.expr("count(quality_flag) > 0 AS is_flagged"))
    )
    days = readings.groupBy(*day_key).agg(
        F.expr("avg(element_value) FILTER (WHERE element = 'TMIN') AS tmin"),
        F.expr("avg(element_value) FILTER (WHERE element = 'TMAX') AS tmax"),
    )
    baselines = with_day_number(days).select(
        *days.columns,
        *[_weekly_median(name).alias(f"usual_{name}") for name in ("tmin", "tmax")],
    )
    examples = checkpoint_dataframe(
        spread_join(
            readings, with_station_location(baselines, stations), day_key
        ).selectExpr(
            *readings.columns,
            "latitude",
            "element_value - if(element = 'TMAX', usual_tmax, usual_tmin) AS departure",
            "if(element = 'TMAX', tmin - usual_tmin, tmax - usual_tmax) AS other_departure",
            "if(element = 'TMAX', element_value - tmin, tmax - element_value) AS temp_range",
        )
    )

    is_training = F.year("obs_date") < first_held_out_year
    score = fit_logistic(examples.filter(is_training), FEATURES, "is_flagged")
    return examples.filter(~is_training).select(
        *readings.columns, score.alias("suspicion")
    )


def _weekly_median(column: str) -> Column:
    """Return the centered seven-day rolling median, which is robust to a single spike."""
    week_window = day_range_window(-3, 3)
    values = F.sort_array(F.collect_list(column).over(week_window))
    return F.get(values, (F.count(column).over(week_window) / 2).cast("int"))
