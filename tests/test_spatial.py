"""Test that distance searches are exact on worst-case station layouts for a grid index."""

import random

import pytest

from skyledger.operators.components import connected_components
from skyledger.plans.catalog import JOBS, get_reference_sql
from skyledger.spatial import box_search, distances
from skyledger.spatial.grid import grid_join
from skyledger.workspace import measured_snapshot
from tests.comparison import assert_matches_sql
from tests.made_up import create_df, collect_sorted_rows, write_tables

DEGREES_PER_KM = 1 / 111.19492664455873


def generate_random_points(rng, count, latitude, longitude, km):
    return [
        (
            latitude + rng.uniform(0, km * DEGREES_PER_KM),
            longitude + rng.uniform(0, km * DEGREES_PER_KM),
        )
        for _ in range(count)
    ]


def crowded_places(rng):
    """Return densely clustered points by country code, each covering a different edge case."""
    return {
        "AA": generate_random_points(rng, 500, 10, 10, km=2) + [(10.0, 10.0)] * 60,
        "BB": generate_random_points(rng, 90, 0, 20, km=0.01)
        + generate_random_points(rng, 90, 40, 70, km=0.01),
        "CC": generate_random_points(rng, 80, 0, 30, km=0.6),
        "DD": generate_random_points(rng, 120, 0, 40, km=0.2)
        + generate_random_points(rng, 120, 0, 40 + 10.19 * DEGREES_PER_KM, km=0.2),
        "EE": generate_random_points(rng, 120, 0, 50, km=0.2)
        + generate_random_points(rng, 120, 0, 50 + 10.2 * DEGREES_PER_KM, km=0.2),
        "FF": generate_random_points(rng, 20, 5, 60, km=0.001),
        "GG": generate_random_points(rng, 250, 7, 80, km=0.002)
        + generate_random_points(rng, 50, 7, 80, km=0.00001) * 3,
    }


def far_flung_places(rng):
    return {
        "AA": [(90.0, rng.uniform(-180, 180)) for _ in range(20)],
        "BB": [(rng.uniform(-90, -89.6), rng.uniform(-180, 180)) for _ in range(60)],
        "CC": [
            (rng.uniform(0, 1), sign * rng.uniform(179.7, 180)) for sign in (-1, 1) * 30
        ],
        "DD": [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)],
        "EE": [(0.0, 9.99 * DEGREES_PER_KM * step) for step in range(200)],
        "FF": [
            (30 + 0.01 * row, 0.01 * column) for row in range(9) for column in range(9)
        ],
        "GG": [(12.0, 34.0)],
    }


@pytest.fixture(scope="module", params=[crowded_places, far_flung_places])
def layout_dir(request, tmp_path_factory):
    rng = random.Random(3)
    station_rows = []
    for country, points in request.param(rng).items():
        rng.shuffle(points)
        station_rows += [
            (f"{country}{index:09d}", *point) for index, point in enumerate(points)
        ]
    return write_tables(tmp_path_factory.mktemp("layout"), {"stations": station_rows})


@pytest.mark.parametrize(
    "name", ["closest_pair_per_country", "nearest_stations", "station_proximity_groups"]
)
def test_search_matches_brute_force(spark, many_tasks, layout_dir, name):
    assert_matches_sql(
        JOBS[name](spark, layout_dir), get_reference_sql(name), layout_dir
    )


def test_box_pairs_per_station_are_bounded_in_dense_cluster(spark, monkeypatch):
    candidate_counts = []

    def spy_measured_snapshot(df, **metric_exprs):
        snapshot_df, metrics = measured_snapshot(df, **metric_exprs)
        candidate_counts.append(snapshot_df.count())
        return snapshot_df, metrics

    monkeypatch.setattr(box_search, "measured_snapshot", spy_measured_snapshot)
    points = generate_random_points(random.Random(2), 20_000, 10, 10, km=2)
    stations_df = create_df(
        spark, "stations", [(f"AA{n:09d}", *point) for n, point in enumerate(points)]
    )
    [pair] = distances.closest_pair_per_country(stations_df).collect()
    assert 1 < pair.distance < 1.0005
    assert sum(candidate_counts) < 20 * len(points)


def create_colocated_stations(spark, count, order_fn):
    points = order_fn(
        generate_random_points(random.Random(4), count, 10, 10, km=0.0009)
    )
    return create_df(
        spark, "stations", [(f"AA{n:09d}", *point) for n, point in enumerate(points)]
    )


@pytest.mark.parametrize("order", [list, sorted])
def test_candidates_per_station_are_bounded_for_ties_within_a_metre(
    spark, monkeypatch, order
):
    candidate_counts = []

    def spy_measured_snapshot(df, **metric_exprs):
        snapshot_df, metrics = measured_snapshot(df, **metric_exprs)
        candidate_counts.append(snapshot_df.count())
        return snapshot_df, metrics

    def spy_grid_join(*args):
        pairs_df = grid_join(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(box_search, "measured_snapshot", spy_measured_snapshot)
    monkeypatch.setattr(distances, "grid_join", spy_grid_join)
    assert (
        distances.nearest_stations(
            create_colocated_stations(spark, 4000, order)
        ).count()
        == 5 * 4000
    )
    assert sum(candidate_counts) < 50 * 4000


def test_ties_are_broken_within_each_group(spark):
    stations_df = create_colocated_stations(spark, 300, sorted).selectExpr(
        "*", "int(right(station_id, 3)) AS n"
    )
    grouped_df = stations_df.selectExpr("*", "explode(array(1, 2)) AS step").filter(
        "n % step = 0"
    )
    nearest_df = (
        distances.nearest_stations(grouped_df, within=["step"])
        .filter("step = 2")
        .drop("step")
    )
    assert collect_sorted_rows(nearest_df) == collect_sorted_rows(
        distances.nearest_stations(stations_df.filter("n % 2 = 0"))
    )


def create_equator_stations(spark, *longitudes):
    rows = [
        (f"NZ{index}", 0.0, longitude) for index, longitude in enumerate(longitudes)
    ]
    return create_df(spark, "stations", rows)


def get_closest_pair_ids(pairs_df):
    return [
        (row.station_id1, row.station_id2)
        for row in distances.get_closest_pairs(pairs_df).collect()
    ]


def test_equidistant_pairs_are_not_deduplicated(spark):
    pairs_df = distances.compute_station_pair_distances(
        create_equator_stations(spark, -1, 0, 1)
    )
    assert get_closest_pair_ids(pairs_df) == [
        ("NZ0", "NZ1"),
        ("NZ1", "NZ2"),
        ("NZ0", "NZ2"),
    ]
    assert distances.get_closest_pairs(pairs_df, n=1).count() == 1


def test_pair_distances_respect_min_and_max_km(spark):
    stations_df = create_equator_stations(spark, 0, 0.005, 3)
    assert (
        get_closest_pair_ids(
            distances.compute_station_pair_distances(stations_df, max_km=100)
        )
        == []
    )
    nearby_pairs_df = distances.compute_station_pair_distances(
        stations_df, min_km=0, max_km=100
    )
    assert get_closest_pair_ids(nearby_pairs_df) == [("NZ0", "NZ1")]


def test_finds_nearest_neighbour_at_antipode(spark):
    nearest_rows = collect_sorted_rows(
        distances.nearest_stations(create_equator_stations(spark, 0, 180, None))
    )
    antipodal_km = pytest.approx(180 / DEGREES_PER_KM, abs=1e-6)
    assert nearest_rows == [
        ("NZ0", 1, "NZ1", antipodal_km),
        ("NZ1", 1, "NZ0", antipodal_km),
    ]


def test_connected_components_on_long_chain_and_large_star(spark):
    node_ids = random.Random(5).sample(range(2000), 2000)
    chain_edges_df = create_df(
        spark, "a bigint, b bigint", [*zip(node_ids, node_ids[1:]), (7, 7), (-1, -1)]
    )
    star_edges_df = spark.range(5000, 65_000).selectExpr("id AS a", "40000L AS b")
    component_sizes_df = (
        connected_components(chain_edges_df.union(star_edges_df))
        .groupBy("component")
        .count()
    )
    assert collect_sorted_rows(component_sizes_df) == [(0, 1999), (5000, 59_999)]


def test_neighbour_search_partition_count_scales_with_input(spark, monkeypatch):
    partition_counts = []

    def spy_grid_join(*args):
        pairs_df = grid_join(*args)
        partition_counts.append(pairs_df.rdd.getNumPartitions())
        return pairs_df

    monkeypatch.setattr(distances, "grid_join", spy_grid_join)
    stations_df = create_equator_stations(spark, *range(60))
    expected = collect_sorted_rows(distances.nearest_stations(stations_df))
    monkeypatch.setattr(distances, "NEIGHBOURS_PER_TASK", 30)
    assert collect_sorted_rows(distances.nearest_stations(stations_df)) == expected
    assert partition_counts == [4, 12]
