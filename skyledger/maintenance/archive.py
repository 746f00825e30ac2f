"""Storage, upserts and compaction for the year-partitioned observation archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.changes import (
    to_initial_versions,
    get_latest_updates,
    get_latest_versions,
    filter_unapplied_updates,
    get_updated_keys,
)
from skyledger.operators.columns import with_year
from skyledger.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from skyledger.sources.stored_table import StoredTable, checkpoint_with_affected_years
from skyledger.sources.tables import rebalance_by


def archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the archive table at ``path``: observations plus a tombstone for each deleted key.

    Tombstones prevent an older, late-arriving update from restoring a deleted observation.
    """
    schema = f"{OBSERVATION_SCHEMA}, update_id bigint, is_deleted boolean, year int"
    return StoredTable(spark, path, schema, by_year=True)


def overwrite_archive(archive: StoredTable, daily: DataFrame) -> None:
    """Overwrite the entire archive with ``daily``.

    Observations are already roughly in arrival order, so they are written without a shuffle.
    """
    archive.replace(with_year(to_initial_versions(daily)))


def merge_updates(
    archive: StoredTable, updates: DataFrame, batch_id: int | None = None
) -> None:
    """Merge a change feed of upserts and deletes; the highest ``update_id`` seen per key wins.

    Unapplied updates are appended as a delta, so the cost scales with the feed rather than the
    archive, and replaying a feed writes nothing. Year partitions are rewritten only when enough
    deltas have accumulated to trigger compaction.
    """
    latest, years = checkpoint_with_affected_years(
        with_year(get_latest_updates(updates))
    )
    # Parquet statistics let this filter skip row groups that contain no updated rows.
    applied = (
        archive.read(years).filter("update_id IS NOT NULL").union(archive.additions())
    )
    unapplied, years = checkpoint_with_affected_years(
        filter_unapplied_updates(latest, get_latest_versions(applied))
    )
    if years:
        archive.add(unapplied, batch_id)
    if archive.is_due_for_compaction():
        compact_archive(archive)


def compact_archive(archive: StoredTable) -> None:
    """Compact deltas into the affected year partitions without changing any observations."""
    deltas, years = checkpoint_with_affected_years(
        with_year(get_latest_versions(archive.additions()))
    )
    unchanged = get_updated_keys(deltas).sparse_join(
        archive.read(years), "left_anti", gather_by="year"
    )
    archive.replace(unchanged.unionByName(rebalance_by(deltas, "year")), years)


def read_current_observations(archive: StoredTable) -> DataFrame:
    """Return the current observations, each with the ``update_id`` that last wrote it, if any."""
    df = archive.read().drop("year")
    if archive.addition_paths():
        deltas = get_latest_versions(archive.additions())
        df = get_updated_keys(deltas).sparse_join(df, "left_anti").unionByName(deltas)
    return df.filter(~F.col("is_deleted")).select(*OBSERVATION_COLUMNS, "update_id")
