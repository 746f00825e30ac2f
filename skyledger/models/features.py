"""Feature definitions and helpers shared across models."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.models.regression import clip_sql
from skyledger.operators.climate import SEASON_ANGLE_SQL
from skyledger.schemas import UNKNOWN_ELEVATION

# Models train on earlier years and predict from this year onward.
FIRST_HELD_OUT_YEAR = 2017

# Bounds on the air temperatures ever recorded on Earth, in tenths of a degree.
COLDEST, HOTTEST = -900, 600

# Station location and seasonality. Multiplying by latitude flips the seasons south of the equator.
LOCATION_SEASON_FEATURES = (
    "abs(latitude)",
    "latitude IS NULL",
    clip_sql(f"nullif(elevation, {UNKNOWN_ELEVATION}D)", -500, 9000),
    f"latitude * cos({SEASON_ANGLE_SQL})",
    f"latitude * sin({SEASON_ANGLE_SQL})",
)


def with_station_location(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the columns required by :data:`LOCATION_SEASON_FEATURES`; null for unmatched stations."""
    return days.join(
        stations.select("station_id", "latitude", "elevation"), "station_id", "left"
    )


def with_day_number(days: DataFrame) -> DataFrame:
    """Add ``day_number``, the ordering column for :func:`day_range_window`."""
    return days.withColumn("day_number", F.unix_date("obs_date"))


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-station window over calendar-day offsets ``start`` to ``end``, inclusive."""
    return (
        Window.partitionBy("station_id").orderBy("day_number").rangeBetween(start, end)
    )
