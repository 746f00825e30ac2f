"""Tests that connected components splits high-degree nodes across tasks with the same result."""

import random

import pytest

from skyledger.operators import components
from tests.made_up import create_df
from tests.plans import get_largest_task_share


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(components, "ROWS_PER_SLICE", 20)


def brute_force_components(edges):
    groups = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def test_hub_edges_are_distributed_across_tasks(spark, many_tasks, monkeypatch):
    small_star = components._small_star
    task_shares = []

    def small_star_spy(edges):
        rewired = small_star(edges)
        task_shares.append(get_largest_task_share(rewired))
        return rewired

    monkeypatch.setattr(components, "_small_star", small_star_spy)
    result = components.connected_components(
        spark.range(1000).selectExpr("id", "1000L AS hub")
    )
    assert dict(result.collect()) == dict.fromkeys(range(1, 1001), 0)
    assert max(task_shares) < 0.5


def test_graph_with_multiple_hubs_matches_brute_force(spark):
    randrange = random.Random(3).randrange
    edges = [(f"n{randrange(3000)}", f"z{randrange(5)}") for _ in range(200)]
    edges += [(f"n{randrange(3000)}", f"n{randrange(3000)}") for _ in range(200)]
    result = components.connected_components(
        create_df(spark, "a string, b string", edges)
    )
    assert dict(result.collect()) == brute_force_components(edges)
