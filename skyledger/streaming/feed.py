"""Streaming jobs for the update feed, whose events can be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.dates import parse_date, to_utc_date
from skyledger.functions.text import extract_country_code
from skyledger.maintenance.archive import merge_updates
from skyledger.operators.columns import filter_elements, with_year
from skyledger.operators.joins import Lookup
from skyledger.schemas import TEMPERATURE_ELEMENTS
from skyledger.sources.stored_table import StoredTable, checkpoint_with_affected_years
from skyledger.streaming.batches import (
    start_append_aggregation,
    read_merged_aggregate,
    start_rewrite_aggregation,
    start_idempotent_sink,
)

_STATION_DAY_KEY = ["station_id", "date"]


def start_update_merge(
    updates: DataFrame, archive: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of the update feed into a stored archive."""
    return start_idempotent_sink(
        updates,
        archive,
        lambda batch, batch_id: merge_updates(archive, batch, batch_id),
        interval,
    )


def get_arrivals_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of earliest TMIN and TMAX arrival times per station-day."""
    schema = (
        "station_id string, date string, tmin_received_at timestamp, tmax_received_at timestamp,"
        " has_archived_tmax boolean, year int"
    )
    return StoredTable(spark, path, schema, by_year=True)


def start_arrival_tracking(
    updates: DataFrame,
    daily: DataFrame,
    table: StoredTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table from :func:`get_arrivals_table`, queried by :func:`find_overdue_days`.

    Completed days are retained, because a TMIN with an earlier timestamp can still make them
    overdue. ``daily`` must be static. The first run stores its station-days that have a TMAX,
    sorted by date, so each batch reads only its own date range.
    """
    schema = "station_id string, date string, year int"
    tmax_table = StoredTable(table.spark, f"{table.path}/maxima", schema, by_year=True)
    if not tmax_table.exists():
        days = with_year(
            filter_elements(daily, ["TMAX"])
            .select(*_STATION_DAY_KEY)
            .dropna()
            .distinct()
        )
        tmax_table.replace(days.orderBy("year", "date", "station_id"))

    def summarise(batch: DataFrame) -> DataFrame:
        arrivals, years = checkpoint_with_affected_years(
            _aggregate_earliest_arrivals(batch)
        )
        min_date, max_date = arrivals.agg(F.min("date"), F.max("date")).first()
        tmax_days = tmax_table.read(years).filter(
            F.col("date").between(min_date, max_date)
        )
        archived = Lookup(arrivals.select(*_STATION_DAY_KEY), _STATION_DAY_KEY).join(
            tmax_days, "left_semi"
        )
        flagged = archived.withColumn("has_archived_tmax", F.lit(True))
        return arrivals.unionByName(flagged, allowMissingColumns=True)

    upserts = filter_elements(updates, TEMPERATURE_ELEMENTS).filter(
        "change_kind != 'delete'"
    )
    arrival_events = upserts.dropna(subset=_STATION_DAY_KEY).selectExpr(
        *_STATION_DAY_KEY,
        "if(element = 'TMIN', received_at, NULL) AS tmin_received_at",
        "if(element = 'TMAX', received_at, NULL) AS tmax_received_at",
        "false AS has_archived_tmax",
    )
    return start_append_aggregation(
        arrival_events, table, _aggregate_earliest_arrivals, summarise, interval
    )


def find_overdue_days(table: StoredTable, hours: int = 48) -> DataFrame:
    """Return days with a TMIN whose TMAX is not archived and did not follow within ``hours``."""
    is_overdue = f"""
        tmin_received_at IS NOT NULL AND NOT has_archived_tmax AND (tmax_received_at IS NULL
        OR unix_micros(tmax_received_at) - unix_micros(tmin_received_at) > {hours * 3600 * 10**6})
    """
    overdue_days = read_merged_aggregate(table, _aggregate_earliest_arrivals).filter(
        is_overdue
    )
    return overdue_days.select(
        *_STATION_DAY_KEY, "tmin_received_at", "tmax_received_at"
    )


def get_feed_counts_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of distinct update, delete and late counts per UTC arrival day and country."""
    schema = (
        "received_day date, country_code string, num_updates bigint, num_deletes bigint,"
        " num_late bigint"
    )
    return StoredTable(spark, path, schema)


def start_feed_counts(
    updates: DataFrame,
    table: StoredTable,
    late_after_days: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table from :func:`get_feed_counts_table`.

    Duplicates can arrive at any time, so the state store retains every ``update_id``.
    """
    received_day = to_utc_date("received_at")
    is_late = F.datediff(received_day, parse_date()) > late_after_days
    update_events = updates.select(
        "update_id",
        received_day.alias("received_day"),
        extract_country_code().alias("country_code"),
        F.expr("1L AS num_updates"),
        F.expr("bigint(change_kind = 'delete') AS num_deletes"),
        is_late.eqNullSafe(True).cast("bigint").alias("num_late"),
    )
    deduplicated = update_events.dropDuplicates(["update_id"]).drop("update_id")
    return start_rewrite_aggregation(
        deduplicated, table, _merge_counts, interval=interval
    )


def _aggregate_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    earliest = arrivals.groupBy(*_STATION_DAY_KEY).agg(
        F.min("tmin_received_at").alias("tmin_received_at"),
        F.min("tmax_received_at").alias("tmax_received_at"),
        F.bool_or("has_archived_tmax").alias("has_archived_tmax"),
    )
    return with_year(earliest)


def _merge_counts(counts: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("num_updates", "num_deletes", "num_late")
    ]
    return counts.groupBy("received_day", "country_code").agg(*sums)
