"""Data profiling and quality checks for orphaned, duplicate and invalid observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import is_valid_date
from skyledger.operators.columns import filter_elements, with_year
from skyledger.operators.joins import join_lookup
from skyledger.schemas import OBSERVATION_KEY
from skyledger.workspace import checkpoint_dataframe

_QUALITY_COUNT_COLUMNS = (
    "num_rows",
    "num_flagged",
    "num_null_values",
    "num_bad_dates",
    "num_orphans",
)


def get_listed_station_ids(stations: DataFrame) -> DataFrame:
    """Return station ids with an ``is_listed`` flag, null for unmatched rows after a left join."""
    return stations.selectExpr("station_id", "true AS is_listed")


def core_observation_counts(daily: DataFrame) -> DataFrame:
    """Count the observations per core element and rank the counts in ascending order."""
    counts = (
        filter_elements(daily)
        .groupBy("element")
        .agg(F.count("*").alias("num_observations"))
    )
    # The unpartitioned window is safe because there are at most five rows.
    return counts.withColumn(
        "count_rank", F.rank().over(Window.orderBy("num_observations"))
    )


def summarise_elements(daily: DataFrame) -> DataFrame:
    """Count the rows and distinct reporting stations per element."""
    return daily.groupBy("element").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("station_id").alias("num_stations"),
    )


def find_orphan_observations(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the observations whose station id is null or not in the station table."""
    return join_lookup(
        daily, stations.select("station_id"), ["station_id"], "left_anti"
    )


def check_station_id_integrity(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Return a one-row referential integrity check of observed ids against the station table.

    Rows with a null station id count as orphan rows, but not as missing stations.
    """
    station_counts = daily.groupBy("station_id").agg(F.count("*").alias("num_rows"))
    num_missing_sql = "count(station_id) FILTER (WHERE is_listed IS NULL)"
    return station_counts.join(
        get_listed_station_ids(stations), "station_id", "left"
    ).selectExpr(
        "count(station_id) AS num_observed_ids",
        f"{num_missing_sql} AS num_missing",
        f"{num_missing_sql} = 0 AS is_subset",
        "coalesce(sum(num_rows) FILTER (WHERE is_listed IS NULL), 0) AS num_orphan_rows",
    )


def repeated_observations(daily: DataFrame) -> DataFrame:
    """Find duplicate observation keys and flag those with conflicting values.

    The input is scanned once and pre-aggregated by value and source. Distinct counts are derived
    from dense ranks to avoid an additional shuffle.
    """
    key_window = Window.partitionBy(*OBSERVATION_KEY)

    def dense_rank_or_zero(col_name: str) -> Column:
        rank = F.dense_rank().over(key_window.orderBy(F.asc_nulls_last(col_name)))
        return F.nvl2(col_name, rank, F.lit(0)).cast("long")

    grouped = daily.dropna(subset=OBSERVATION_KEY).groupBy(
        *OBSERVATION_KEY, "element_value", "source_flag"
    )
    return (
        grouped.count()
        .withColumn("num_rows", F.sum("count").over(key_window))
        .filter("num_rows > 1")
        .withColumns(
            {
                "value_rank": dense_rank_or_zero("element_value"),
                "source_rank": dense_rank_or_zero("source_flag"),
            }
        )
        .groupBy(*OBSERVATION_KEY, "num_rows")
        .agg(
            F.max("value_rank").alias("num_values"),
            F.max("source_rank").alias("num_sources"),
            F.min("element_value").alias("min_value"),
            F.max("element_value").alias("max_value"),
        )
        .withColumn("is_conflict", F.col("num_values") > 1)
    )


def summarize_quality_by_source(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Count flagged, null-valued, invalid-date and orphan rows.

    Counts are reported per source and year, per source, and overall. Rows are pre-aggregated by
    station before the join to the station table to avoid skew.
    """
    per_station = (
        with_year(daily)
        .groupBy("station_id", "source_flag", "year")
        .agg(
            F.count("*").alias("num_rows"),
            F.count("quality_flag").alias("num_flagged"),
            F.count_if(F.isnull("element_value")).alias("num_null_values"),
            (F.count("*") - F.count_if(is_valid_date())).alias("num_bad_dates"),
        )
    )
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _QUALITY_COUNT_COLUMNS
    ]
    per_year = checkpoint_dataframe(
        per_station.join(get_listed_station_ids(stations), "station_id", "left")
        .withColumn("num_orphans", F.expr("if(is_listed, 0, num_rows)"))
        .groupBy("source_flag", "year")
        .agg(*totals)
    )
    per_source = per_year.groupBy("source_flag").agg(
        F.lit("source").alias("scope"), *totals
    )
    overall = per_year.agg(F.lit("all").alias("scope"), *totals)
    return (
        per_year.select(F.lit("source_year").alias("scope"), "*")
        .unionByName(per_source, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
    )
