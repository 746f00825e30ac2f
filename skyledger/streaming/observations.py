"""Running aggregates over a stream of observations: country rainfall and station records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.columns import filter_elements
from skyledger.operators.enrichment import with_country_name
from skyledger.operators.rainfall import (
    merge_rainfall_aggregates,
    compute_yearly_country_rainfall,
)
from skyledger.operators.station_days import get_qc_passed_readings
from skyledger.schemas import OBSERVATION_KEY
from skyledger.sources.stored_table import StoredTable
from skyledger.streaming.batches import (
    start_append_aggregation,
    read_merged_aggregate,
    start_rewrite_aggregation,
)


def get_rainfall_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of running precipitation counts, totals and means per year and country."""
    schema = (
        "year int, country_code string, country_name string, num_values bigint,"
        " total_rain double, avg_rain double"
    )
    return StoredTable(spark, path, schema)


def start_country_rainfall(
    observations: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    table: StoredTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table from :func:`get_rainfall_table`."""
    return start_rewrite_aggregation(
        filter_elements(observations, ["PRCP"]).select(
            *OBSERVATION_KEY, "element_value"
        ),
        table,
        summarise=lambda batch: compute_yearly_country_rainfall(batch, stations),
        combine=lambda partials: with_country_name(
            merge_rainfall_aggregates(partials), countries
        ),
        interval=interval,
    )


def get_station_records_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of record highs, lows and latest dates per station and core element.

    Only QC-passed readings are included.
    """
    schema = (
        "station_id string, element string, record_high double, high_date date,"
        " record_low double, low_date date, last_date date"
    )
    return StoredTable(spark, path, schema)


def start_station_records(
    observations: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table from :func:`get_station_records_table`. Ties keep the earliest date."""
    candidate_records = get_qc_passed_readings(observations).selectExpr(
        "station_id",
        "element",
        "element_value AS record_high",
        "obs_date AS high_date",
        "element_value AS record_low",
        "obs_date AS low_date",
        "obs_date AS last_date",
    )
    return start_append_aggregation(
        candidate_records, table, _merge_records, interval=interval
    )


def read_station_records(table: StoredTable) -> DataFrame:
    """Read the table from :func:`get_station_records_table`, one row per station and element."""
    return read_merged_aggregate(table, _merge_records)


def _merge_records(records: DataFrame) -> DataFrame:
    return records.groupBy("station_id", "element").agg(
        F.expr("max(record_high) AS record_high"),
        F.expr("min(struct(-record_high, high_date)).high_date AS high_date"),
        F.expr("min(record_low) AS record_low"),
        F.expr("min(struct(record_low, low_date)).low_date AS low_date"),
        F.expr("max(last_date) AS last_date"),
    )
