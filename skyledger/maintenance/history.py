"""Observation version history (SCD Type 2), used to reproduce past analyses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.columns import with_year
from skyledger.operators.joins import Lookup
from skyledger.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY, OBSERVATION_SCHEMA
from skyledger.sources.stored_table import StoredTable
from skyledger.sources.tables import rebalance_by
from skyledger.workspace import checkpoint_dataframe

# A hot key can have an unbounded number of updates. To limit skew, order updates within hourly
# buckets and then order the buckets, so no window partition holds a key's entire history.
_HOURLY_KEY = [*OBSERVATION_KEY, "hour"]


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the :func:`build_observation_versions` table, partitioned by observation year."""
    version_fields = "update_id bigint, valid_from timestamp, valid_to timestamp"
    return StoredTable(
        spark, path, f"{OBSERVATION_SCHEMA}, {version_fields}, year int", by_year=True
    )


def build_observation_versions(daily: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each ``daily`` row and effective upsert with its validity interval and ``year``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means
    unbounded. An update takes effect on receipt, unless a higher ``update_id`` for the same key
    has arrived by then. A delete only closes the previous version. Updates with a null key column
    are ignored.
    """
    effective = checkpoint_dataframe(_filter_effective_updates(updates))
    buckets = effective.groupBy(*_HOURLY_KEY).agg(F.min("received_at").alias("start"))
    buckets = buckets.withColumn(
        "next_start", F.lead("start").over(_across_hours_window())
    )
    valid_to = F.coalesce(
        F.lead("received_at").over(_within_hour_window()), "next_start"
    )
    revisions = (
        effective.join(buckets, _HOURLY_KEY)
        .withColumns({"valid_from": F.col("received_at"), "valid_to": valid_to})
        .filter("change_kind != 'delete'")
        .select(*OBSERVATION_COLUMNS, "update_id", "valid_from", "valid_to")
    )
    first_changes = effective.groupBy(*OBSERVATION_KEY).agg(
        F.min("received_at").alias("valid_to")
    )
    valid_to_lookup = Lookup(first_changes, OBSERVATION_KEY)
    # Rows without updates keep their arrival order, which is already roughly clustered by year.
    originals = valid_to_lookup.sparse_join(with_year(daily), gather_by="year")
    return rebalance_by(with_year(revisions), "year").unionByName(
        originals, allowMissingColumns=True
    )


def archive_as_of(history: StoredTable, timestamp: Column) -> DataFrame:
    """Return the versions that were valid at ``timestamp``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    return history.read().filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )


def _filter_effective_updates(updates: DataFrame) -> DataFrame:
    dedup_key = [*OBSERVATION_KEY, "received_at"]
    payload = F.struct(*[name for name in updates.columns if name not in dedup_key])
    deduplicated = (
        updates.dropna(subset=OBSERVATION_KEY)
        .groupBy(*dedup_key)
        .agg(F.max_by(payload, "update_id").alias("highest"))
        .selectExpr(
            *dedup_key, "highest.*", "unix_seconds(received_at) div 3600 AS hour"
        )
    )
    preceding_window = _across_hours_window().rowsBetween(Window.unboundedPreceding, -1)
    buckets = deduplicated.groupBy(*_HOURLY_KEY).agg(
        F.max("update_id").alias("update_id")
    )
    buckets = buckets.select(
        *_HOURLY_KEY, F.max("update_id").over(preceding_window).alias("earlier_id")
    )
    running_max_id = F.greatest(
        "earlier_id", F.max("update_id").over(_within_hour_window())
    )
    joined = deduplicated.join(buckets, _HOURLY_KEY).withColumn(
        "earlier_id", running_max_id
    )
    return joined.filter("update_id = earlier_id").drop("earlier_id")


def _within_hour_window() -> WindowSpec:
    return Window.partitionBy(*_HOURLY_KEY).orderBy("received_at")


def _across_hours_window() -> WindowSpec:
    return Window.partitionBy(*OBSERVATION_KEY).orderBy("hour")
