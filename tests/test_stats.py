"""Tests for row positions, quantiles, histograms and outlier trimming."""

import random

import numpy as np
import pytest

from skyledger.operators import stats
from skyledger.operators.ranking import quantile, with_count_rank, with_row_position
from tests.made_up import create_df, collect_sorted_rows
from tests.plans import get_largest_task_share


def create_single_column_df(spark, values):
    return create_df(spark, "x double", [(value,) for value in values])


@pytest.fixture
def values(spark):
    return create_single_column_df(spark, [1, 2, 4, 8, 16, 100, None])


def test_row_position_distributes_skewed_key_across_tasks(spark, settings, many_tasks):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, NULL, 'hot') AS key", "if(id % 3 = 0, id, 5) AS x"
    )
    with settings({"spark.sql.shuffle.partitions": "32"}):
        numbered_df = with_row_position(skewed_df, ["key"], ["x"])
        assert get_largest_task_share(numbered_df) < 0.25
        groups = numbered_df.toArrow().to_pandas().groupby("key", dropna=False)
    assert groups.ngroups == 2
    for _, group in groups:
        group = group.sort_values("rows_before")
        assert list(group.rows_before) == list(range(len(group)))
        assert group.x.is_monotonic_increasing
        assert set(group.rows_in_group) == {len(group)}


def test_frequency_weighted_quantiles_match_numpy(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (key, rng.randrange(40), rng.randint(1, 5)) for key in [1, 2, 2, *[3] * 300]
    ]
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    counts_df = create_df(spark, "key int, x double, n bigint", rows)
    grouped = with_row_position(counts_df, ["key"], ["x"], copies="n").groupBy("key")
    for key, *actual in grouped.agg(
        *[quantile("x", p) for p in probabilities]
    ).collect():
        sample = [x for group, x, n in rows if group == key for _ in range(n)]
        assert actual == pytest.approx(np.quantile(sample, probabilities))


def test_equal_counts_share_a_rank(spark):
    counts_df = create_df(
        spark, "name string, n bigint", [("a", 5), ("b", 9), ("c", 5), (None, 1)]
    )
    ranked = collect_sorted_rows(with_count_rank(counts_df, "n"))
    assert ranked == [("a", 5, 2), ("b", 9, 1), ("c", 5, 2), (None, 1, 4)]


def test_table_shape_and_first_rows(values):
    assert stats.get_table_shape(values).first() == (7, 1)
    assert collect_sorted_rows(stats.get_first_rows(values, 2, ["x"])) == [(1,), (2,)]
    assert stats.get_first_rows(values, 3).count() == 3


def test_summary_statistics_ignore_nulls(values):
    moments = (6, 21.83333, 38.68032)
    assert tuple(stats.describe_column(values, "x").first()) == pytest.approx(
        (*moments, 1, 100)
    )
    summary = tuple(stats.describe_with_quartiles(values, "x").first())
    assert summary == pytest.approx((*moments, 1, 2.5, 6, 14, 100, 11.5, 25.5))
    low_cardinality_summary = stats.describe_with_quartiles(
        values, "x", few_values=True
    ).first()
    assert tuple(low_cardinality_summary) == pytest.approx(summary)
    assert (
        stats.compute_iqr_upper_fence(values, "x", k=1.5).first().upper_fence == 31.25
    )


def test_trimming_excludes_both_bounds(values):
    assert collect_sorted_rows(stats.trim_outliers(values, "x", 1, 16)) == [
        (2,),
        (4,),
        (8,),
    ]
    assert collect_sorted_rows(stats.trim_outliers(values, "x", 4)) == [(8,), (16,)]


@pytest.mark.parametrize(
    "sample, bins",
    [
        ([0, 1, 2, 9, None], [(1, 0, 3, 3, 3), (2, 3, 6, 0, 3), (3, 6, 9, 1, 3)]),
        ([0, 3, 6, 9], [(1, 0, 3, 1, 4.5), (2, 3, 6, 1, 4.5), (3, 6, 9, 2, 4.5)]),
        ([7, 7], [(1, 7, 7, 2, 7)]),
        ([None], []),
    ],
    ids=["empty bin", "values on edges", "constant", "no values"],
)
def test_histogram(spark, sample, bins):
    assert (
        collect_sorted_rows(
            stats.compute_histogram(create_single_column_df(spark, sample), "x", bins=3)
        )
        == bins
    )


@pytest.mark.parametrize(
    "sample",
    [[1.0, 1.2, 4.0], [n / 10 for n in range(10, 41)], [n / 7 for n in range(-4, 27)]],
)
def test_histogram_counts_match_fractional_bin_edges(spark, sample):
    bins = collect_sorted_rows(
        stats.compute_histogram(create_single_column_df(spark, sample), "x", bins=15)
    )
    for bin_number, lower, upper, count, _ in bins:
        assert count == sum(
            lower <= x < upper or (bin_number, x) == (15, upper) for x in sample
        )
    assert bins[1][3] > 0


def test_iterative_trimming_stops_when_no_rows_are_removed(values):
    iterations_df = stats.trim_outliers_iteratively(values, "x").select(
        "num_values", "upper_fence", "num_removed"
    )
    assert [tuple(row) for row in iterations_df.collect()] == [
        (6, 25.5, 1),
        (5, 14, 1),
        (4, 8.25, 0),
    ]
