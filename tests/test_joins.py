"""Test that skew-safe joins match a plain join and distribute hot keys across tasks."""

import pytest

from skyledger.operators import joins
from tests.made_up import create_df, collect_sorted_rows
from tests.plans import get_largest_task_share, get_physical_plan

NO_BROADCAST_CONFIG = {joins.BROADCAST_LIMIT_CONF_KEY: "0"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the rows are identical and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 100) END AS key"
    return spark.range(400_000, numPartitions=32).selectExpr(key_expr, "1 AS value")


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "a"),
        ("1", "b"),
        ("5", "c"),
        ("5", "d"),
        ("unused", "e"),
        (None, "f"),
    ]
    return create_df(spark, "key string, label string", rows)


def count_row_occurrences(df):
    return collect_sorted_rows(df.groupBy(*df.columns).count())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONFIG], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_plain_join(settings, facts, lookup, how, limits):
    with settings(limits):
        joined_df = joins.join_lookup(facts, lookup, ["key"], how)
    expected_df = facts.join(lookup, "key", how)
    assert joined_df.columns == expected_df.columns
    assert count_row_occurrences(joined_df) == count_row_occurrences(expected_df)


@pytest.mark.parametrize(
    "limits, is_shuffled",
    [
        ({}, False),
        ({joins.BROADCAST_LIMIT_CONF_KEY: "100"}, True),
        ({"spark.sql.autoBroadcastJoinThreshold": "-1"}, True),
    ],
)
def test_lookup_is_broadcast_only_within_threshold(
    settings, facts, lookup, limits, is_shuffled
):
    with settings(limits):
        plan = get_physical_plan(joins.join_lookup(facts, lookup, ["key"]))
    assert ("SortMergeJoin" in plan) == is_shuffled


def test_hot_and_null_keys_are_distributed_across_tasks(
    settings, many_tasks, facts, lookup
):
    with settings({**NO_BROADCAST_CONFIG, "spark.sql.shuffle.partitions": "64"}):
        unsalted_df = facts.join(lookup.hint("merge"), "key", "left")
        assert get_largest_task_share(unsalted_df) >= 200_000 / unsalted_df.count()
        assert get_largest_task_share(joins.join_lookup(facts, lookup, ["key"])) < 0.2


def test_salting_is_deterministic_regardless_of_row_order(spark, many_tasks, lookup):
    facts_df = spark.range(200_000, numPartitions=2).selectExpr("'hot' AS key", "id")

    def get_partition_checksums(df):
        joined_df = joins.spread_join(df, lookup, ["key"]).selectExpr(
            "spark_partition_id() t", "id"
        )
        return collect_sorted_rows(joined_df.groupBy("t").sum("id"))

    expected = get_partition_checksums(facts_df)
    assert len(expected) > 1
    assert (
        get_partition_checksums(facts_df.sortWithinPartitions("id", ascending=False))
        == expected
    )


def test_many_to_many_join_handles_right_side_skew(spark, settings):
    left_df = spark.range(30).selectExpr("id % 3 AS key", "id AS a")
    right_df = spark.range(20_000).selectExpr("if(id < 10, 1L, 0L) AS key", "id AS b")
    with settings({"spark.sql.shuffle.partitions": "16"}):
        pairs_df = joins.many_to_many_join(left_df, right_df, ["key"])
        assert get_largest_task_share(pairs_df) < 0.25
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == left_df.join(right_df, "key").count()
    )


def test_many_to_many_join_handles_left_side_skew(spark, settings):
    left_df = spark.range(180_000).selectExpr("if(id < 30, 1, 0) AS key", "id AS a")
    right_df = spark.range(2020).selectExpr("if(id < 20, 0, 1) AS key", "id AS b")
    with settings({"spark.sql.shuffle.partitions": "16"}):
        pairs_df = joins.many_to_many_join(left_df, right_df, ["key"])
        assert get_largest_task_share(pairs_df) < 0.25
    aggs = "count(*)", "sum(hash(a, b))"
    assert (
        pairs_df.selectExpr(*aggs).first()
        == left_df.join(right_df, "key").selectExpr(*aggs).first()
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark, settings):
    def is_broadcastable(key):
        return joins.Lookup(create_df(spark, "key string", [(key,)]), ["key"]).is_small

    with settings({joins.BROADCAST_LIMIT_CONF_KEY: "1000"}):
        assert is_broadcastable("short")
        assert not is_broadcastable("long" * 300)


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.spread_join(facts, lookup, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        joins.spread_join(facts, lookup.selectExpr("1L AS value"), ["value"])


def test_salted_join_matches_negative_zero_hot_key_to_zero(spark):
    facts_df = spark.range(100_000).selectExpr("-0.0D AS key", "id")
    lookup_df = create_df(spark, "key double", [(0.0,)])
    assert joins.spread_join(facts_df, lookup_df, ["key"], "inner").count() == 100_000


def test_salting_supports_map_and_variant_columns(spark, many_tasks, lookup):
    facts_df = spark.range(200_000, numPartitions=1).selectExpr(
        "'hot' AS key",
        "struct(map('id', id) AS tags) AS row",
        "parse_json('1') AS extra",
    )
    partition_ids_df = joins.spread_join(facts_df, lookup, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    assert partition_ids_df.distinct().count() > 1
