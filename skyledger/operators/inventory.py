"""Summarise the station element inventory and reconcile it with the observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.columns import filter_elements, with_year
from skyledger.schemas import CORE_ELEMENTS


def get_inventory_year_ranges(inventory: DataFrame) -> DataFrame:
    """Return the earliest ``first_year`` and latest ``last_year`` per station and element."""
    return inventory.groupBy("station_id", "element").agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )


def summarise_inventory(inventory: DataFrame) -> DataFrame:
    """Compute each station's year range and distinct element counts in a single scan.

    Rows with a null element do not contribute to the aggregates. The core and other counts are
    null rather than 0.
    """
    has_element = F.col("element").isNotNull()
    is_core = F.col("element").isin(*CORE_ELEMENTS)
    return (
        get_inventory_year_ranges(inventory)
        .groupBy("station_id")
        .agg(
            F.min(F.when(has_element, F.col("first_year"))).alias("first_year"),
            F.max(F.when(has_element, F.col("last_year"))).alias("last_year"),
            F.count("element").alias("all_elem_count"),
            F.nullifzero(F.count_if(is_core)).alias("core_elem_count"),
            F.nullifzero(F.count_if(~is_core)).alias("other_elem_count"),
        )
    )


def get_station_year_spans(inventory: DataFrame) -> DataFrame:
    """Return the first and last year of each station with at least one element."""
    summary = summarise_inventory(inventory).filter("all_elem_count > 0")
    return summary.select("station_id", "first_year", "last_year")


def count_elements_per_station(inventory: DataFrame) -> DataFrame:
    """Count the distinct elements per station."""
    return summarise_inventory(inventory).select("station_id", "all_elem_count")


def count_core_elements_per_station(inventory: DataFrame) -> DataFrame:
    """Count the distinct core elements per station, omitting stations with none."""
    return summarise_inventory(filter_elements(inventory)).select(
        "station_id", "core_elem_count"
    )


def count_other_elements_per_station(inventory: DataFrame) -> DataFrame:
    """Count the distinct non-core elements per station, omitting stations with none."""
    summary = summarise_inventory(inventory).filter("other_elem_count > 0")
    return summary.select("station_id", "other_elem_count")


def find_stations_with_all_core_elements(inventory: DataFrame) -> DataFrame:
    """Return inventory stations with every core element, even if not in the station table."""
    return count_core_elements_per_station(inventory).filter(
        F.col("core_elem_count") == len(CORE_ELEMENTS)
    )


def count_core_inventory(inventory: DataFrame) -> DataFrame:
    """Count the inventory rows and distinct stations per core element."""
    return (
        filter_elements(inventory)
        .groupBy("element")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("station_id").alias("num_stations"),
        )
    )


def find_single_element_stations(
    stations: DataFrame, inventory: DataFrame, element: str = "PRCP"
) -> DataFrame:
    """Return the stations whose inventory contains only ``element``, with its year range."""
    single_element_stations = (
        inventory.filter("element IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.bool_and(F.col("element") == element).alias("is_only"),
        )
        .filter("is_only")
        .drop("is_only")
    )
    return stations.drop("first_year", "last_year").join(
        single_element_stations, "station_id"
    )


def reconcile_inventory(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare the inventory year range with the observed range per station and element.

    ``status`` is ``not_in_inventory``, ``not_observed``, ``outside_range`` or ``within_range``.
    An inventory range with a null first or last year is unbounded on that side.
    """
    inventory_ranges = get_inventory_year_ranges(
        inventory.filter("element IS NOT NULL")
    ).selectExpr(
        "station_id",
        "element",
        "first_year AS claimed_first",
        "last_year AS claimed_last",
        "true AS is_claimed",
    )
    observed_ranges = (
        with_year(daily.dropna(subset=["station_id", "element"]))
        .groupBy("station_id", "element")
        .agg(
            F.min("year").alias("observed_first"),
            F.max("year").alias("observed_last"),
            F.count("year").alias("num_rows"),
        )
        .filter("num_rows > 0")
    )
    status = F.expr("""
        CASE WHEN is_claimed IS NULL THEN 'not_in_inventory'
             WHEN num_rows = 0 THEN 'not_observed'
             WHEN observed_first < claimed_first OR observed_last > claimed_last
                  THEN 'outside_range'
             ELSE 'within_range'
        END""")
    return (
        inventory_ranges.join(observed_ranges, ["station_id", "element"], "full")
        .fillna({"num_rows": 0})
        .withColumn("status", status)
        .drop("is_claimed")
    )
