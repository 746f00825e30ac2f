"""Test that rain event detection is exact, with shuffle and graph sizes bounded by the input."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.plans.catalog import JOBS, get_reference_sql
from skyledger.spatial import groups
from skyledger.spatial.box_search import find_candidate_box_pairs, with_initial_box
from skyledger.spatial.grid import select_station_points
from tests.comparison import assert_matches_sql
from tests.made_up import create_df, write_tables
from tests.plans import count_shuffled_rows


def generate_stations(count, max_degrees):
    uniform = random.Random(1).uniform
    return [
        (
            f"AA{n}",
            uniform(-max_degrees, max_degrees),
            uniform(-max_degrees, max_degrees),
        )
        for n in range(count)
    ]


def test_box_is_not_shuffled_to_every_grid_cell_in_search_radius(spark, settings):
    points_df = select_station_points(
        create_df(spark, "stations", generate_stations(500, 80))
    )
    sites_df = with_initial_box(
        points_df.withColumns({"reach": F.lit(100.0), "side": F.lit(57.0)})
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert max(count_shuffled_rows(find_candidate_box_pairs(sites_df))) < 3 * 500


def test_consecutive_rain_days_at_one_station_add_no_edges(spark, monkeypatch):
    edge_counts = []

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(groups, "connected_components", spy_connected_components)
    daily_df = create_df(
        spark, "daily", [("AA0", f"201701{day}", "PRCP", 100) for day in range(10, 30)]
    )
    [event] = groups.detect_rain_events(
        daily_df, create_df(spark, "stations", generate_stations(1, 1))
    ).collect()
    assert (event.num_station_days, edge_counts) == (20, [0])


@pytest.mark.parametrize("witnesses", [0, 2])
def test_finds_edges_missed_by_witness_points(spark, tmp_path, monkeypatch, witnesses):
    monkeypatch.setattr(groups, "WITNESSES", witnesses)
    station_rows = generate_stations(300, 3)
    randrange = random.Random(2).randrange
    daily_rows = [
        (row[0], f"201701{randrange(10, 30)}", "PRCP", randrange(100, 500))
        for row in station_rows
    ]
    data_dir = write_tables(
        tmp_path / "data", {"stations": station_rows, "daily": daily_rows}
    )
    job_name = "regional_rain_events"
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), get_reference_sql(job_name), data_dir
    )
