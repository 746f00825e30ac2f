"""Merge logic for the observation change feed and station file snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import Lookup
from skyledger.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY, STATION_COLUMNS


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` per station, date and element.

    The result has the observation columns, ``update_id`` and ``is_deleted``. Updates with a null
    key column are ignored.
    """
    flagged = updates.withColumn("is_deleted", F.col("change_kind") == "delete")
    return get_latest_versions(flagged.dropna(subset=OBSERVATION_KEY))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by observation key, keeping the row with the highest ``update_id``.

    ``versions`` must have the output schema of :func:`get_latest_updates`.
    """
    value_columns = [
        name for name in OBSERVATION_COLUMNS if name not in OBSERVATION_KEY
    ]
    payload = F.struct(*value_columns, "update_id", "is_deleted")
    latest = versions.groupBy(*OBSERVATION_KEY).agg(
        F.max_by(payload, "update_id").alias("latest")
    )
    return latest.select(*OBSERVATION_KEY, "latest.*")


def to_initial_versions(daily: DataFrame) -> DataFrame:
    """Convert observations to the :func:`get_latest_updates` schema, with a null ``update_id``."""
    return daily.selectExpr("*", "bigint(NULL) AS update_id", "false AS is_deleted")


def filter_unapplied_updates(latest: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the latest updates that are neither applied nor superseded in the archive."""
    applied = archive.filter("update_id IS NOT NULL").selectExpr(
        *OBSERVATION_KEY, "update_id AS applied_id"
    )
    joined = latest.join(applied, list(OBSERVATION_KEY), "left")
    return joined.filter("applied_id IS NULL OR update_id > applied_id").drop(
        "applied_id"
    )


def get_updated_keys(latest: DataFrame) -> Lookup:
    """Return a lookup of the keys whose existing rows are superseded by the latest updates."""
    return Lookup(latest.select(*OBSERVATION_KEY), OBSERVATION_KEY)


def apply_updates(daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``daily``, replacing or removing all rows of each updated key."""
    unchanged = get_updated_keys(latest).sparse_join(daily, "left_anti")
    return unchanged.unionByName(latest.filter("NOT is_deleted").select(*daily.columns))


def merge_station_snapshot(stations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a newer snapshot into ``stations`` and return every station from either side.

    ``status`` is ``added`` or ``changed`` when the snapshot's values are applied. Otherwise it is
    ``unchanged``, ``absent`` or ``conflict`` (the snapshot has differing rows for the station).
    ``is_listed`` is false for a new station with a conflict.
    """
    attributes = F.struct(*STATION_COLUMNS[1:])
    incoming = (
        snapshot.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(F.min(attributes).alias("offered"), F.max(attributes).alias("rival"))
    )
    status_sql = """
        CASE WHEN offered != rival THEN 'conflict'
             WHEN offered IS NULL THEN 'absent'
             WHEN stored IS NULL THEN 'added'
             WHEN offered = stored THEN 'unchanged'
             ELSE 'changed'
        END AS status"""
    return (
        stations.select("station_id", attributes.alias("stored"))
        .join(incoming, "station_id", "full")
        .selectExpr("*", status_sql)
        .withColumn(
            "merged", F.expr("if(status IN ('added', 'changed'), offered, stored)")
        )
        .selectExpr(
            "station_id", "merged.*", "status", "merged IS NOT NULL AS is_listed"
        )
    )
