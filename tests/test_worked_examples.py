"""Tests for jobs on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date

import pytest

from skyledger.maintenance.history import build_observation_versions
from skyledger.operators import extremes, inventory, quality, rainfall, screening
from skyledger.plans.rainfall import top_rainfall_regions
from skyledger.spatial import groups, interpolation, nearby_series
from tests.made_up import (
    FEED_START,
    generate_dates,
    create_df,
    collect_sorted_rows,
    update,
    write_tables,
)

DEGREES_PER_KM = 180 / (math.pi * 6371)


def create_equator_stations_at_km(spark, **offsets_km):
    return create_df(
        spark,
        "stations",
        [(name, 0.0, km * DEGREES_PER_KM) for name, km in offsets_km.items()],
    )


def series(station, element, start_date, values):
    dated_values = zip(generate_dates(start_date, len(values)), values)
    return [
        (station, day, element, value)
        for day, value in dated_values
        if value is not None
    ]


def test_snow_season_boundaries_depend_on_hemisphere(spark):
    readings = [
        ("20160630", "SNOW", 10),
        ("20160701", "SNOW", 20),
        ("20160701", "SNWD", 25),
    ]
    readings += [("20170101", "SNOW", 0), ("20170102", "SNWD", -9999)]
    daily_df = create_df(
        spark, "daily", [(station, *row) for station in "NS" for row in readings]
    )
    stations_df = create_df(spark, "stations", [("N", 60.0), ("S", -45.0)])
    june, july = date(2016, 6, 30), date(2016, 7, 1)
    assert collect_sorted_rows(
        extremes.summarise_snow_seasons(daily_df, stations_df)
    ) == [
        ("N", 2016, 1, 1, 0, 10, None, june, june),
        ("N", 2017, 3, 1, 1, 20, 25, july, july),
        ("S", 2016, 2, 2, 1, 30, 25, june, july),
    ]


def test_classifies_each_rainfall_outlier_cause(spark):
    # Twenty baseline years set the quartiles to 10 and 20, giving an upper fence of 30.
    daily_rows = [
        ("OK1", f"{1980 + year}0101", "PRCP", 10 + year % 2 * 10) for year in range(20)
    ]
    outlier_readings = {
        "AA1": (900, None, "X"),
        "AA2": (10,),
        "BB1": (900,),
        "BB2": (10,),
        "CC1": (900,),
    }
    outlier_readings |= {"DD1": (800,), "DD2": (900,)}
    daily_rows += [
        (station, "20170101", "PRCP", *reading)
        for station, reading in outlier_readings.items()
    ]
    stations_df = create_df(
        spark, "stations", [(station,) for station in ["OK1", *outlier_readings]]
    )
    assert collect_sorted_rows(
        rainfall.classify_outlier_causes(
            create_df(spark, "daily", daily_rows), stations_df
        )
    ) == [
        (2017, "AA", 455, 30, 10, "AA1", 10, "flagged_readings"),
        (2017, "BB", 455, 30, 455, "BB1", 10, "one_station"),
        (2017, "CC", 900, 30, 900, "CC1", None, "only_station"),
        (2017, "DD", 850, 30, 850, "DD2", 800, "widespread"),
    ]


def test_top_regions_break_ties_by_name(spark, tmp_path):
    rain_by_station = {"AA1": 50, "BB1": 50, "CC1": 90}
    tables = {
        "stations": [(station,) for station in rain_by_station],
        "daily": [
            (station, "20170101", "PRCP", value)
            for station, value in rain_by_station.items()
        ],
        "map_regions": [("AA", "West"), ("BB", "Isle"), ("AA", "East"), ("CC", "Wet")],
    }
    assert collect_sorted_rows(
        top_rainfall_regions(spark, write_tables(tmp_path, tables), n=2)
    ) == [
        ("mean_yearly_rain", 1, "AA", "East", 50),
        ("mean_yearly_rain", 2, "BB", "Isle", 50),
        ("total_rain", 1, "CC", "Wet", 90),
        ("total_rain", 2, "AA", "East", 50),
    ]


def test_tmax_imputation_weights_neighbours_by_inverse_distance(spark):
    stations_df = create_equator_stations_at_km(
        spark, gap=0, near=0.5, far=4, beyond=26
    )
    daily_rows = series("gap", "TMIN", "20170101", [10, 11])
    for station, tmax in (("near", 100), ("far", 200), ("beyond", 900)):
        daily_rows += [
            (station, "20170101", "TMIN", 0),
            (station, "20170101", "TMAX", tmax),
        ]
    imputed_df = nearby_series.fill_tmax_from_neighbours(
        create_df(spark, "daily", daily_rows), stations_df
    )
    # Weights of 1 and 1/4 give a diurnal temperature range of (100 + 50) / 1.25.
    assert collect_sorted_rows(imputed_df) == [
        ("gap", date(2017, 1, 1), 10, 2, pytest.approx(130)),
        ("gap", date(2017, 1, 2), 11, 0, None),
    ]


def test_correlation_requires_thirty_overlapping_days(spark, monkeypatch):
    candidate_ids = []
    original_pairs_within = nearby_series.pairs_within

    def spy_pairs_within(left_df, right_df, km):
        candidate_ids.extend(
            station for [station] in left_df.select("station_id1").collect()
        )
        return original_pairs_within(left_df, right_df, km)

    monkeypatch.setattr(nearby_series, "pairs_within", spy_pairs_within)
    stations_df = create_equator_stations_at_km(
        spark, a=0, b=10, flat=30, later=1, short=2
    )
    daily_rows = series("a", "TMAX", "20170115", range(30))
    daily_rows += series("b", "TMAX", "20170115", range(0, -60, -2))
    daily_rows += series("flat", "TMAX", "20170115", [1] * 30)
    daily_rows += series("later", "TMAX", "20170116", range(30))
    daily_rows += series("short", "TMAX", "20170115", range(29))
    result_df = nearby_series.compute_pair_temperature_correlation(
        create_df(spark, "daily", daily_rows), stations_df
    )
    assert collect_sorted_rows(result_df) == [
        ("a", "b", pytest.approx(10), 30, 43.5, pytest.approx(-1)),
        ("b", "flat", pytest.approx(20), 30, -30, None),
    ]
    assert sorted(candidate_ids) == ["a", "b", "flat", "later"]


def test_grid_interpolation_weights_stations_by_inverse_squared_distance(spark):
    stations_df = create_df(
        spark,
        "stations",
        [("a", 0.5 + 2 * DEGREES_PER_KM, 0.5), ("b", 0.5 - 4 * DEGREES_PER_KM, 0.5)],
    )
    daily_rows = series("a", "PRCP", "20170101", [0, 20]) + series(
        "b", "PRCP", "20170101", [60]
    )
    grid_df = interpolation.interpolate_rainfall_grid(
        create_df(spark, "daily", daily_rows), stations_df
    )
    assert collect_sorted_rows(grid_df) == [
        (0, 0, 2017, 2, pytest.approx((4 * 10 + 60) / 5))
    ]


def test_inventory_reconciliation_assigns_each_status(spark):
    coverage = {"PRCP": (2000, 2010), "TMAX": (2000, None), "SNOW": (1990, 1991)}
    coverage = create_df(
        spark,
        "inventory",
        [("a", 0, 0, element, *years) for element, years in coverage.items()],
    )
    daily_rows = [
        ("a", "20110101", element) for element in ("PRCP", "TMAX", "TMIN")
    ] + [("a", "?", "SNOW")]
    result_df = inventory.reconcile_inventory(
        create_df(spark, "daily", daily_rows), coverage
    )
    assert collect_sorted_rows(result_df.select("element", "num_rows", "status")) == [
        ("PRCP", 1, "outside_range"),
        ("SNOW", 0, "not_observed"),
        ("TMAX", 1, "within_range"),
        ("TMIN", 1, "not_in_inventory"),
    ]


def test_duplicates_conflict_only_when_values_differ(spark):
    readings_by_day = {
        "once": [(1, "A")],
        "twice": [(1, "A"), (1, "A"), (None, "B")],
        "torn": [(1, None), (3, "A")],
        None: [(1, "A"), (2, "A")],
    }
    daily_rows = [
        ("a", day, "PRCP", value, None, None, source)
        for day in readings_by_day
        for value, source in readings_by_day[day]
    ]
    assert collect_sorted_rows(
        quality.repeated_observations(create_df(spark, "daily", daily_rows))
    ) == [
        ("a", "torn", "PRCP", 2, 2, 1, 1, 3, True),
        ("a", "twice", "PRCP", 3, 1, 2, 1, 1, False),
    ]


def test_quality_issues_roll_up_by_source(spark):
    daily_rows = [
        ("a", "20170230", "PRCP", None, None, "X", "A"),
        ("z", "20160101", "PRCP", 1),
    ]
    result_df = quality.summarize_quality_by_source(
        create_df(spark, "daily", daily_rows), create_equator_stations_at_km(spark, a=0)
    )
    assert collect_sorted_rows(result_df) == [
        ("all", None, None, 2, 1, 1, 1, 1),
        ("source", "A", None, 1, 1, 1, 1, 0),
        ("source", None, None, 1, 0, 0, 0, 1),
        ("source_year", "A", 2017, 1, 1, 1, 1, 0),
        ("source_year", None, 2016, 1, 0, 0, 0, 1),
    ]


def test_screening_assigns_each_outcome(spark):
    daily_rows = series(
        "spiky", "TMAX", "20170101", [0, 250, 0, 249, 0, None, 300, 0, 601, 0]
    )
    daily_rows += series("steady", "TMAX", "20170101", [0] * 18 + [200, 201])
    daily_rows += series("short", "TMAX", "20170101", [0] * 18 + [201])
    daily_rows += [
        ("odd", "20170101", *row) for row in [("TMIN", 5), ("TMAX", 4), ("PRCP", -1)]
    ]
    daily_rows += [
        ("odd", "20170101", "SNOW", 3, None, "X"),
        ("odd", "20170101", "SNWD", -9999),
    ]
    result_df = screening.screen_observations(create_df(spark, "daily", daily_rows))
    assert result_df.count() == len(daily_rows) - 1
    assert collect_sorted_rows(
        result_df.filter("outcome != 'passed'").drop("obs_date", "element")
    ) == [
        ("odd", -1, "impossible"),
        ("odd", 4, "inverted"),
        ("odd", 5, "inverted"),
        ("spiky", 250, "spike"),
        ("spiky", 601, "impossible"),
        ("steady", 201, "outlier"),
    ]


def test_superseded_update_creates_no_version(spark):
    key = "a", "20170101", "PRCP"
    changes = [
        (2, 0.25, "upsert"),
        (1, 0.5, "upsert"),
        (4, 0.75, "delete"),
        (3, 5, "upsert"),
    ]
    changes += [(5, 9, "upsert"), (6, 9, "upsert")]
    updates_df = create_df(
        spark, "daily_updates", [update(*change, *key) for change in changes] * 2
    )
    versions_df = build_observation_versions(
        create_df(spark, "daily", [key]), updates_df
    )
    hour_offset_exprs = [
        f"(unix_seconds(valid_{bound}) - {FEED_START.timestamp()}D) / 3600"
        for bound in ("from", "to")
    ]
    assert collect_sorted_rows(
        versions_df.selectExpr("update_id", *hour_offset_exprs)
    ) == [
        (2, 0.25, 0.75),
        (6, 9, None),
        (None, None, 0.25),
    ]


def test_rain_at_nearby_stations_on_consecutive_days_forms_one_event(spark):
    stations_df = create_equator_stations_at_km(spark, c=0, b=99, a=198, far=299)
    daily_rows = series("c", "PRCP", "20161231", [100, 99, 150])
    daily_rows += series("b", "PRCP", "20170101", [200]) + series(
        "far", "PRCP", "20170102", [100]
    )
    daily_rows += series("a", "PRCP", "20170102", [300, None, 100])
    assert collect_sorted_rows(
        groups.detect_rain_events(
            create_df(spark, "daily", daily_rows * 2), stations_df
        )
    ) == [
        (date(2016, 12, 31), "c", date(2017, 1, 2), 3, 4, 750, 300),
        (date(2017, 1, 2), "far", date(2017, 1, 2), 1, 1, 100, 100),
        (date(2017, 1, 4), "a", date(2017, 1, 4), 1, 1, 100, 100),
    ]
