"""Test that a feed too large to broadcast shuffles only affected rows, not the whole archive."""

import pytest

from skyledger.maintenance import archive, history
from skyledger.operators import changes, joins, key_filter
from tests.made_up import create_df, collect_sorted_rows, update
from tests.plans import count_shuffled_rows

NO_BROADCAST_CONFIG = {joins.BROADCAST_LIMIT_CONF_KEY: "0"}

# Synthetic readings, each duplicated, and an update feed that affects one in fifty stations.
DAILY_ROWS = [(f"NZ{n}", "20170101", "PRCP", n) for n in range(1000)] * 2 + [
    (None, None, "PRCP", 1)
]
UPDATE_ROWS = [
    update(n, 0, "upsert" if n % 100 else "delete", f"NZ{n}", "20170101", "PRCP", 5)
    for n in range(0, 1100, 50)
]


@pytest.fixture
def tables(spark):
    return create_df(spark, "daily", DAILY_ROWS), create_df(
        spark, "daily_updates", UPDATE_ROWS
    )


def assert_minimal_shuffle(settings, build_df):
    with settings(NO_BROADCAST_CONFIG):
        result_df = build_df()
    assert max(count_shuffled_rows(result_df)) < len(DAILY_ROWS) / 10
    assert collect_sorted_rows(result_df) == collect_sorted_rows(build_df())


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("max_blocks", [1, 1000], ids=["overfull", "roomy"])
def test_sparse_join_matches_plain_join(spark, settings, monkeypatch, how, max_blocks):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    facts_df = spark.range(6000).selectExpr("id", "nullif(id % 3000, 7) AS key")
    lookup_df = spark.range(700).selectExpr(
        "nullif(id % 600 * 7, 7) AS key", "id AS label"
    )
    with settings(NO_BROADCAST_CONFIG):
        joined_df = joins.Lookup(lookup_df, ["key"]).sparse_join(facts_df, how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert (joined_df.columns, collect_sorted_rows(joined_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_version_history_does_not_shuffle_unaffected_rows(settings, tables):
    assert_minimal_shuffle(
        settings, lambda: history.build_observation_versions(*tables)
    )


def test_reading_merged_archive_does_not_shuffle_unaffected_rows(
    spark, settings, tables, tmp_path
):
    daily_df, updates_df = tables
    table = archive.archive_table(spark, str(tmp_path))
    archive.overwrite_archive(table, daily_df)
    archive.merge_updates(table, updates_df)
    assert_minimal_shuffle(settings, lambda: archive.read_current_observations(table))

    merged_rows = collect_sorted_rows(archive.read_current_observations(table))
    with settings(NO_BROADCAST_CONFIG):
        archive.compact_archive(table)
    assert collect_sorted_rows(archive.read_current_observations(table)) == merged_rows


def test_apply_updates_does_not_shuffle_unaffected_rows(settings, tables):
    daily_df, updates_df = tables
    latest_updates_df = changes.get_latest_updates(updates_df)
    assert_minimal_shuffle(
        settings, lambda: changes.apply_updates(daily_df, latest_updates_df)
    )
