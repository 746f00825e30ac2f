"""Tests for temperature and rainfall analyses on small datasets with known results."""

from datetime import date

import pytest

from skyledger.operators import (
    climate,
    extremes,
    quality,
    rainfall,
    station_days,
    temperature,
    unpaired,
)
from tests.made_up import generate_dates, create_df, collect_sorted_rows


def series(element, start_date, values):
    """Build observations for station NZ1 on consecutive days, skipping None values."""
    dated_values = zip(generate_dates(start_date, len(values)), values)
    return [
        ("NZ1", day, element, value) for day, value in dated_values if value is not None
    ]


@pytest.fixture
def stations(spark):
    return create_df(spark, "stations", [("NZ1", -0.1, 4.9, None, None, "One", "GSN")])


def test_null_station_id_counts_as_orphan_but_not_unknown_station(spark, stations):
    daily_df = create_df(spark, "daily", [("NZ1",), (None,)])
    assert quality.find_orphan_observations(daily_df, stations).count() == 1
    assert quality.check_station_id_integrity(daily_df, stations).first() == (
        1,
        0,
        True,
        1,
    )


def test_unmatched_station_id_is_not_assigned_a_country(spark, stations):
    daily_df = create_df(
        spark,
        "daily",
        [("NZ9", "20170101", element, 5) for element in ("TMIN", "PRCP")],
    )
    assert temperature.get_country_temperatures(daily_df, stations).count() == 0
    assert collect_sorted_rows(
        rainfall.compute_yearly_country_rainfall(daily_df, stations)
    ) == [(2017, None, 1, 5, 5)]


def test_tmax_with_null_value_still_pairs_with_tmin(spark, stations):
    rows = [*series("TMIN", "20170101", [1, 1, 1])] * 2 + [
        ("NZ1", "20170101", "TMAX", None)
    ]
    daily_df = create_df(spark, "daily", rows)
    assert collect_sorted_rows(unpaired.tmin_without_tmax(daily_df)) == [
        ("NZ1", "20170102"),
        ("NZ1", "20170103"),
    ]
    counts_by_network = collect_sorted_rows(
        unpaired.count_missing_tmax_by_network(daily_df, stations)
    )
    assert counts_by_network == [
        ("gsn_flag", "GSN", 1, 2),
        ("hcn_crn_flag", None, 1, 2),
    ]


def test_pooled_mean_weights_observations_equally(spark, stations):
    rows = series("TMIN", "20170101", [0, 0]) + series("TMAX", "20170101", [300])
    temperatures_df = temperature.get_country_temperatures(
        create_df(spark, "daily", rows), stations
    )
    assert collect_sorted_rows(
        temperature.yearly_mean_temperature(temperatures_df)
    ) == [(2017, 3, 100, 0, 300)]


def test_trimming_with_default_and_computed_upper_bound(spark):
    means = [-1, 0, 10, 20, 30, 76, 77, None, 10, 10]
    rows = [(year, "NZ", mean) for year, mean in enumerate(means)]
    yearly_df = create_df(spark, "year int, country_code string, avg_rain double", rows)
    assert collect_sorted_rows(
        rainfall.compute_trimmed_country_rainfall(yearly_df)
    ) == [("NZ", 26, 6)]
    assert collect_sorted_rows(
        rainfall.compute_trimmed_country_rainfall(yearly_df, upper=None)
    ) == [("NZ", 16, 5)]
    ranks = [
        row.rain_rank
        for row in rainfall.rank_country_years_by_rainfall(yearly_df).collect()
    ]
    assert ranks == [1, 2, 3, 4, 5, 5, 5, 8, 9, None]
    assert [
        row.year
        for row in rainfall.rank_country_years_by_rainfall(yearly_df, n=2).collect()
    ] == [6, 5]


def test_dry_spell_spans_year_boundary_but_not_missing_days(spark):
    rain_rows = series("PRCP", "20161230", [0, 9, 0, None, 0, 0, 0, 10, 0])
    spells = collect_sorted_rows(
        extremes.longest_dry_spells(create_df(spark, "daily", rain_rows))
    )
    assert spells == [("NZ1", date(2016, 12, 30), date(2017, 1, 1), 3, 3)]


def test_wettest_period_requires_complete_window(spark):
    rain_rows = series(
        "PRCP", "20161222", [900, None, 900, 900, 900, None, 7, 1, 1, 1, 1, 7]
    )
    periods = collect_sorted_rows(
        extremes.find_wettest_periods(create_df(spark, "daily", rain_rows))
    )
    assert periods == [("NZ1", 2017, date(2017, 1, 1), 11)]


def test_heat_wave_requires_tmax_strictly_above_percentile(spark):
    tmax_rows = series("TMAX", "20170101", [*range(27), 50, 70, 60])
    waves = collect_sorted_rows(
        extremes.heat_waves(create_df(spark, "daily", tmax_rows * 2))
    )
    assert waves == [("NZ1", date(2017, 1, 28), date(2017, 1, 30), 3, 26, 70)]


def test_completeness_includes_gaps_at_start_and_end_of_year(spark):
    rows = series("SNOW", "20151231", [0] * 368) + series("SNOW", "20171231", [0])
    completeness_df = station_days.record_completeness(create_df(spark, "daily", rows))
    assert [row[2:] for row in collect_sorted_rows(completeness_df)] == [
        (2015, 1, 1 / 365, 364),
        (2016, 366, 1, 0),
        (2017, 2, 2 / 365, 363),
    ]


def test_trend_excludes_seasonality(spark, stations):
    rows = [
        ("NZ1", f"{2000 + year}{month:02d}01", element, 100 * month + 2 * year)
        for month in range(1, 5)
        for year in range(month, month + 3)
        for element in ("TMIN", "TMAX")
    ]
    monthly_df = climate.compute_monthly_mean_temperatures(
        create_df(spark, "daily", rows)
    )
    anomalies_df = climate.compute_monthly_anomalies(monthly_df)
    # Each month has anomalies of -2, 0 and 2, but the pooled data spans more than three years.
    slope = 16 / 23
    assert collect_sorted_rows(climate.fit_station_trends(anomalies_df)) == [
        ("NZ1", 12, 2001, 2006, pytest.approx(10 * slope))
    ]
    assert collect_sorted_rows(climate.compute_anomaly_grid(anomalies_df, stations))[
        0
    ] == (-5, 0, 2001, 1, 1, -2)
