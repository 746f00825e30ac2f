"""Tests that compare model fits and sketch estimates with exact brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from skyledger.operators.sketches import QUANTILES, estimate_frequent_stations
from skyledger.operators.year_offsets import estimate_year_offsets
from skyledger.plans import estimates, temperature
from skyledger.plans.shared_sql import CORE_ELEMENTS_SQL, STATION_DAYS, YEAR
from tests.comparison import fetch_rows
from tests.made_up import create_df, collect_sorted_rows


def test_seasonal_cycles_match_least_squares_fit(spark, data_dir):
    series = defaultdict(list)
    for station, day, tmax, tmin, *_ in fetch_rows(f"FROM {STATION_DAYS}", data_dir):
        for element, value in (("TMAX", tmax), ("TMIN", tmin)):
            if value is not None:
                series[station, element].append(
                    (day.month, day.timetuple().tm_yday, value)
                )
    expected = {}
    for key, days in series.items():
        months, days_of_year, values = np.array(days).T
        if len(set(months)) >= 9:
            angles = 2 * np.pi * days_of_year / 365.25
            design = np.column_stack(
                [np.ones(len(days)), np.cos(angles), np.sin(angles)]
            )
            coefficients = np.linalg.lstsq(design, values)[0]
            expected[key] = (
                len(days),
                *coefficients,
                np.std(values - design @ coefficients),
            )

    fits = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(temperature.fit_seasonal_cycles(spark, data_dir))
    }

    assert fits.keys() == expected.keys()
    for key, fit in fits.items():
        assert fit == pytest.approx(expected[key], abs=1e-4)


def test_year_offset_residuals_sum_to_zero_per_year(spark, data_dir):
    monthly = fetch_rows(
        f"""SELECT station_id, month(obs_date), year(obs_date), avg((tmax + tmin) / 2)
            FROM {STATION_DAYS} WHERE tmax + tmin IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    result = collect_sorted_rows(
        temperature.station_adjusted_temperature(spark, data_dir)
    )
    offsets = {year: offset for year, _, offset in result}

    series = defaultdict(dict)
    for station, month, year, mean in monthly:
        series[station, month][year] = mean
    residuals = defaultdict(list)
    for means in series.values():
        if means.keys() & offsets.keys():
            baseline = np.mean([mean - offsets[year] for year, mean in means.items()])
            for year, mean in means.items():
                residuals[year].append(mean - baseline - offsets[year])

    assert bool(result) == bool(monthly)
    assert not result or offsets[max(row[2] for row in monthly)] == 0
    for year, num_months, _ in result:
        assert len(residuals[year]) == num_months
        assert sum(residuals[year]) == pytest.approx(0, abs=1e-6)


def test_year_offsets_ignore_new_station_baseline_and_disconnected_years(spark):
    monthly = create_df(
        spark,
        "station_id string, year int, month int, mean_temp double",
        [
            *[("cold", 2000, 1, 0), ("cold", 2001, 1, 2)],
            *[("hot", 2001, 7, 302), ("hot", 2002, 7, 305)],
            *[("old", 1950, 1, 9), ("old", 1951, 1, 9), ("cold", 1999, 2, 4)],
        ],
    )
    expected = [(2000, 1, -5), (2001, 2, -3), (2002, 1, 0)]
    np.testing.assert_allclose(
        collect_sorted_rows(estimate_year_offsets(monthly)), expected
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = fetch_rows(
        f"""SELECT element, year, count(*), count(DISTINCT station_id),
                   count(DISTINCT (station_id, date))
            FROM (SELECT *, {YEAR} AS year FROM daily)
            WHERE station_id IS NOT NULL AND year IS NOT NULL AND element IN {CORE_ELEMENTS_SQL}
            GROUP BY GROUPING SETS ((element, year), (element))
            ORDER BY element, year NULLS LAST""",
        data_dir,
    )
    estimated = collect_sorted_rows(
        estimates.approx_reporting_stations(spark, data_dir)
    )

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    exact = fetch_rows(
        f"""SELECT element, {YEAR} AS year, list(element_value) FROM daily
            WHERE element_value IS NOT NULL AND year IS NOT NULL AND element IN {CORE_ELEMENTS_SQL}
            GROUP BY ALL""",
        data_dir,
    )
    groups = {(element, year): np.array(values) for element, year, values in exact}
    estimated = estimates.approx_element_quartiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in estimated) == sorted(groups)
    for row in estimated:
        values = groups[row.element, row.year]
        n = len(values)
        assert (row.num_values, row.min_value, row.max_value) == (
            n,
            values.min(),
            values.max(),
        )
        for name, quantile in QUANTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.002) * n + 1
            assert (values <= row[name]).sum() >= (quantile - 0.002) * n - 1


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sql = (
        "SELECT station_id, count(*) FROM daily WHERE station_id IS NOT NULL GROUP BY 1"
    )
    heavy_hitters = estimates.approx_busiest_stations(spark, data_dir)
    _assert_heavy_hitters(
        collect_sorted_rows(heavy_hitters), dict(fetch_rows(sql, data_dir))
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    station_expr = """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 900 = 1 THEN 'heavy'
                      WHEN id % 1500 = 2 THEN 'light' ELSE string(id) END AS station_id"""
    daily = spark.range(900_000, numPartitions=4).selectExpr(station_expr)
    counts = {"flood": 300_000, "heavy": 1000, "light": 600}
    _assert_heavy_hitters(
        collect_sorted_rows(estimate_frequent_stations(daily)), counts, total=900_000
    )


def _assert_heavy_hitters(estimated, exact_counts, total=None):
    total = total or sum(exact_counts.values())
    assert {row[0] for row in estimated} >= {
        s for s, n in exact_counts.items() if n >= 0.001 * total
    }
    for station, est_rows, total_rows in estimated:
        assert exact_counts[station] >= 0.0008 * total
        assert abs(est_rows - exact_counts[station]) <= 0.0002 * total
        assert total_rows == total
