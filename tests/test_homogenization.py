"""Tests that breakpoints injected into temperature series are detected, measured and corrected."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.plans.neighbours import (
    homogenize_temperature_series,
    temperature_breakpoints,
)
from skyledger.plans.shared_sql import (
    GEOLOCATED_STATIONS,
    STATION_DAYS,
    distance_km_sql,
)
from skyledger.sources.tables import read_table, write_table
from skyledger.spatial.homogenization import detect_breaks, homogenize
from tests.comparison import assert_matches_sql, fetch_rows
from tests.made_up import create_df, collect_sorted_rows

# Station ID -> {first (year, month) at the new level: shift size}.
INJECTED_BREAKPOINTS = {
    "island0": {(2005, 1): 30},
    "town1": {(2004, 7): 15},
    "town4": {(2002, 3): -20, (2008, 10): 12},
}
# Without a neighbouring station, a breakpoint is indistinguishable from a climate shift.
UNDETECTABLE_BREAKPOINTS = {"lonely0": {(2005, 1): 30}}


def generate_month_of_readings(station, year, month, mean, num_days):
    rng = random.Random(f"{station} {year} {month}")
    noise = [rng.gauss(0, 8) for _ in range(num_days)]
    baseline = mean - sum(noise) / num_days
    return [
        (station, f"{year}{month:02d}{day:02d}", element, baseline + error + offset)
        for day, error in enumerate(noise, 1)
        for element, offset in (("TMIN", -40), ("TMAX", 40))
    ]


@pytest.fixture(scope="module")
def network(spark):
    """Return daily readings, stations and ground-truth monthly means for the current instruments."""
    rng = random.Random(11)
    months = [(year, month) for year in range(2000, 2012) for month in range(1, 13)]
    daily, stations, true_means = [], [], {}
    for region, num_stations, latitude in (
        ("town", 7, 45.0),
        ("island", 2, 0.0),
        ("lonely", 1, -45.0),
    ):
        # The region shares a warming trend and one abrupt climate shift. Neither is a breakpoint.
        regional_signal = {
            (y, m): rng.gauss(0, 20) + 2 * (y - 2000) + 25 * (y > 2006)
            for y, m in months
        }
        for index in range(num_stations):
            station = f"{region}{index}"
            stations.append((station, latitude + 0.1 * index, 10.0))
            shifts = (INJECTED_BREAKPOINTS | UNDETECTABLE_BREAKPOINTS).get(station, {})
            for year_month in months[9 * index * (index > 4) :]:
                seasonal_term = (80 + 5 * index) * math.cos(year_month[1] * math.pi / 6)
                true_mean = (
                    30 * index
                    + seasonal_term
                    + regional_signal[year_month]
                    + rng.gauss(0, 2)
                )
                bias = -sum(
                    shift for start, shift in shifts.items() if year_month < start
                )
                if year_month in shifts or rng.random() > 0.05:
                    daily += generate_month_of_readings(
                        station, *year_month, true_mean + bias, 28
                    )
                    true_means[station, *year_month] = true_mean
    daily += generate_month_of_readings("unlisted", 2000, 1, 5, 28)
    daily += generate_month_of_readings("town0", 1999, 12, 900, 1)
    return (
        create_df(spark, "daily", daily),
        create_df(spark, "stations", stations),
        true_means,
    )


def test_detects_injected_breakpoints_without_false_positives(network):
    daily, stations, _ = network
    detected = collect_sorted_rows(
        detect_breaks(daily, stations).select("station_id", "year", "month", "shift")
    )
    assert detected == [
        (station, *year_month, pytest.approx(shift, abs=1.5))
        for station, shifts in INJECTED_BREAKPOINTS.items()
        for year_month, shift in shifts.items()
    ]


def test_adjusted_series_match_current_instrument(network):
    daily, stations, true_means = network
    adjusted = homogenize(daily, stations).collect()
    assert len(adjusted) == len(true_means) + 2
    for row in adjusted:
        if row.station_id in INJECTED_BREAKPOINTS:
            assert row.adjusted_temp == pytest.approx(true_means[row[:3]], abs=2)
        else:
            assert (row.adjustment, row.adjusted_temp) == (0, row.mean_temp)


def test_jobs_detect_and_correct_breakpoints_injected_into_sample(
    spark, network_dir, tmp_path
):
    # Bias every eighth station by -2 °C up to the midpoint of its record. In the query, `witness` is
    # a nearby reference station with at least ten overlapping days on each side of the breakpoint.
    injected = fetch_rows(
        f"""
        WITH days AS (SELECT * FROM {STATION_DAYS} WHERE tmax + tmin IS NOT NULL),
        steps AS (
            SELECT station_id, date_trunc('month', quantile_disc(obs_date, 0.5)) AS start
            FROM days JOIN {GEOLOCATED_STATIONS} USING (station_id) GROUP BY station_id HAVING count(*) >= 90
            QUALIFY row_number() OVER (ORDER BY md5(station_id)) % 8 = 0),
        witnesses AS (
            SELECT steps.station_id, b.station_id AS witness
            FROM steps JOIN {GEOLOCATED_STATIONS} a USING (station_id) JOIN days own USING (station_id)
            JOIN days theirs USING (obs_date) JOIN {GEOLOCATED_STATIONS} b ON b.station_id = theirs.station_id
            WHERE a.station_id <> b.station_id AND {distance_km_sql("a", "b")} < 100
            GROUP BY ALL
            HAVING least(count_if(obs_date < start), count_if(obs_date >= start)) >= 10)
        SELECT station_id, strftime(start, '%Y%m%d'), count(witness)
        FROM steps LEFT JOIN witnesses USING (station_id) GROUP BY ALL""",
        network_dir,
    )
    injected_df = create_df(
        spark, "station_id string, start string, witnesses bigint", injected
    )
    daily = read_table(spark, network_dir, "daily")
    data_dir = str(tmp_path)
    bias = F.expr("if(date < start AND element IN ('TMIN', 'TMAX'), 20, 0)")
    joined_df = daily.join(injected_df, "station_id", "left")
    write_table(
        joined_df.withColumn("element_value", daily.element_value - bias),
        data_dir,
        "daily",
    )
    write_table(read_table(spark, network_dir, "stations"), data_dir, "stations")

    breakpoints = temperature_breakpoints(spark, data_dir).collect()
    shifts = {
        (row.station_id, f"{row.year}{row.month:02d}01"): row.shift
        for row in breakpoints
    }
    detected = [row for row in injected if 12 < shifts.get(row[:2], 0) < 28]
    with_references = [row for row in injected if row[2] >= 2]
    false_positives = {row.station_id for row in breakpoints} - {
        row[0] for row in injected
    }
    series = homogenize_temperature_series(spark, data_dir).collect()
    assert len(detected) >= 0.3 * len(injected)
    assert len(set(detected) & set(with_references)) >= 0.7 * len(with_references) > 10
    assert len(false_positives) <= 0.01 * len({row.station_id for row in series})

    breakpoint_dates = {station: start for station, start, _ in detected}
    errors = [
        abs(
            row.adjustment
            - 20 * (f"{row.year}{row.month:02d}01" < breakpoint_dates[row.station_id])
        )
        for row in series
        if row.station_id in breakpoint_dates
    ]
    assert sum(errors) / len(errors) < 2


def test_subtracting_adjustment_restores_every_monthly_mean(spark, data_dir):
    series = homogenize_temperature_series(spark, data_dir)
    restored = series.selectExpr(
        "station_id", "year", "month", "adjusted_temp - adjustment AS mean"
    )
    expected_sql = f"""
        SELECT station_id, CAST(year(obs_date) AS INT) AS year,
               CAST(month(obs_date) AS INT) AS month, avg((tmax + tmin) / 2) AS mean
        FROM {STATION_DAYS} WHERE tmax + tmin IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(restored, expected_sql, data_dir)
