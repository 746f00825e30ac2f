"""Physical plausibility checks, applied regardless of the publisher's quality flags.

Thresholds are in tenths of a degree Celsius.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import Lookup
from skyledger.operators.sizing import compute_num_partitions
from skyledger.operators.station_days import get_valid_readings
from skyledger.schemas import MISSING_VALUE, TEMPERATURE_ELEMENTS
from skyledger.workspace import measured_snapshot

PASSED = "passed"

COLDEST, HOTTEST = -900, 600
MIN_SPIKE = 250
MAX_DEPARTURE = 200
MIN_VALUES_FOR_MEDIAN = 20

# A task buffers several copies of its readings, one per sort order that the checks require.
READINGS_PER_TASK = 500_000


def screen_observations(daily: DataFrame) -> DataFrame:
    """Return one value per station, day and core element, with its screening ``outcome``.

    The daily value is the minimum for TMIN and the maximum otherwise. The outcome is the first
    check that fails:

    - ``impossible``: an out-of-range temperature or a negative amount. Excluded from other checks;
    - ``spike``: a temperature far above, or far below, those of both adjacent days;
    - ``inverted``: either temperature of a day whose minimum exceeds its maximum;
    - ``outlier``: a temperature far from the station's median for that calendar month;
    - ``passed``: no check failed, including when a check had too little data to run.

    Readings are aggregated by day first, so window sizes are bounded by the number of days. All
    windows share one shuffle, whose partition count scales with the size of the archive.
    """
    value = F.col("element_value")
    is_temperature = F.col("element").isin(*TEMPERATURE_ELEMENTS)
    is_impossible = F.when(is_temperature, ~value.between(COLDEST, HOTTEST)).otherwise(
        value < 0
    )
    daily_values = _aggregate_daily_values(_partition_readings_by_station(daily))
    outcome = (
        F.when(is_impossible, "impossible")
        .when(_is_spike(), "spike")
        .when(_is_inverted(), "inverted")
        .when(_is_outlier(), "outlier")
        .otherwise(PASSED)
    )
    with_temp = daily_values.withColumn(
        "temp", F.when(is_temperature & ~is_impossible, value)
    )
    return with_temp.select(*daily_values.columns, outcome.alias("outcome"))


def _partition_readings_by_station(daily: DataFrame) -> DataFrame:
    """Repartition readings by station, pre-aggregating skewed stations to daily values."""
    counts, metrics = measured_snapshot(
        daily.groupBy("station_id").count(), rows=F.sum("count")
    )
    hot_keys = Lookup(
        counts.filter(F.col("count") > READINGS_PER_TASK).drop("count"), ["station_id"]
    )
    readings = get_valid_readings(daily).filter(F.col("element_value") != MISSING_VALUE)
    non_skewed = hot_keys.join(readings, "left_anti").drop("quality_flag")
    pre_aggregated = _aggregate_daily_values(hot_keys.join(readings, "left_semi"))
    num_partitions = compute_num_partitions(
        daily.sparkSession, metrics["rows"] or 0, READINGS_PER_TASK
    )
    return non_skewed.unionByName(pre_aggregated).repartition(
        num_partitions, "station_id"
    )


def _aggregate_daily_values(readings: DataFrame) -> DataFrame:
    agg_expr = (
        "if(element = 'TMIN', min(element_value), max(element_value)) AS element_value"
    )
    return readings.groupBy("station_id", "obs_date", "element").agg(F.expr(agg_expr))


def _is_spike() -> Column:
    series_window = Window.partitionBy("station_id", "element").orderBy("obs_date")
    diff_prev, diff_next = (
        F.when(
            F.datediff("obs_date", F.lag("obs_date", offset).over(series_window))
            == offset,
            F.col("temp") - F.lag("temp", offset).over(series_window),
        )
        for offset in (1, -1)
    )
    is_peak = (diff_prev >= MIN_SPIKE) & (diff_next >= MIN_SPIKE)
    return is_peak | ((diff_prev <= -MIN_SPIKE) & (diff_next <= -MIN_SPIKE))


def _is_inverted() -> Column:
    day_window = Window.partitionBy("station_id", "obs_date")
    tmin, tmax = (
        F.max(F.when(F.col("element") == element, F.col("temp"))).over(day_window)
        for element in TEMPERATURE_ELEMENTS
    )
    return F.isnotnull("temp") & (tmin > tmax)


def _is_outlier() -> Column:
    month_window = Window.partitionBy("station_id", "element", F.month("obs_date"))
    deviation = F.abs(F.col("temp") - F.median("temp").over(month_window))
    return (F.count("temp").over(month_window) >= MIN_VALUES_FOR_MEDIAN) & (
        deviation > MAX_DEPARTURE
    )
