"""The station table and upserts from new snapshots of the station file."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.changes import merge_station_snapshot
from skyledger.operators.joins import join_lookup
from skyledger.schemas import STATION_LAYOUT, TABLE_SCHEMAS
from skyledger.sources.fixed_width import parse_fixed_width
from skyledger.sources.stored_table import StoredTable
from skyledger.workspace import checkpoint_dataframe


def station_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the station table at ``path``, with one row per station ID."""
    return StoredTable(spark, path, TABLE_SCHEMAS["stations"])


def conflict_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of conflicting lines from the latest snapshot, kept for manual review."""
    return StoredTable(spark, path, "station_id string, line string")


def upsert_stations(
    stations: StoredTable, conflicts: StoredTable, lines: DataFrame
) -> DataFrame:
    """Upsert a snapshot's lines into the station table and return each station with its ``status``.

    Stations are never deleted, and those with conflicting rows in the snapshot are left unchanged.
    """
    snapshot = parse_fixed_width(lines, STATION_LAYOUT, keep_line=True)
    merged = checkpoint_dataframe(merge_station_snapshot(stations.read(), snapshot))
    conflict_ids = merged.filter("status = 'conflict'").select("station_id")
    conflicts.replace(
        join_lookup(
            snapshot.select("station_id", "line"),
            conflict_ids,
            ["station_id"],
            "left_semi",
        )
    )
    stations.replace(merged.filter("is_listed"))
    return merged.drop("is_listed")
