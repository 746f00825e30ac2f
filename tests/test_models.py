"""Test the ML models for row coverage, prediction quality and data leakage."""

import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansSummary

from skyledger.models.climate_zones import assign_climate_zones
from skyledger.plans import estimates
from skyledger.plans.shared_sql import OBS_DATE, STATION_DAYS
from tests.comparison import assert_matches_sql, connect, fetch_rows
from tests.made_up import create_df, collect_sorted_rows

RAIN_EXAMPLES_SQL = f"""(
    SELECT today.station_id, today.obs_date, today.prcp > 0 AS is_wet
    FROM {STATION_DAYS} today JOIN {STATION_DAYS} yesterday
      ON yesterday.station_id = today.station_id AND yesterday.obs_date = today.obs_date - 1
    WHERE today.prcp IS NOT NULL AND yesterday.prcp IS NOT NULL)"""

PROFILES_SQL = f"""(
    SELECT station_id, list(tmax ORDER BY month) || list(tmin ORDER BY month) AS profile
    FROM (SELECT station_id, month(obs_date) AS month, avg(tmax) AS tmax, avg(tmin) AS tmin
          FROM {STATION_DAYS} GROUP BY ALL)
    GROUP BY station_id HAVING count(tmax) + count(tmin) = 24)"""


@pytest.fixture(scope="module")
def maxima(spark, training_dir):
    return _to_sorted_pandas(estimates.learn_missing_tmax(spark, training_dir))


@pytest.fixture(scope="module")
def forecasts(spark, training_dir):
    return _to_sorted_pandas(estimates.learn_next_day_rain(spark, training_dir))


@pytest.fixture(scope="module")
def scores(spark, training_dir):
    return _to_sorted_pandas(estimates.learn_suspect_readings(spark, training_dir))


@pytest.fixture
def altered(training_dir, tmp_path):
    """Return a factory that copies the training data with one column of ``daily`` modified."""

    def create_modified_copy(column, condition, value):
        shutil.copy(f"{training_dir}/stations.parquet", tmp_path)
        replacement = f"if({condition}, {value}, {column}) AS {column}"
        with connect(training_dir) as connection:
            daily = connection.sql(f"SELECT * REPLACE ({replacement}) FROM daily")
            daily.write_parquet(f"{tmp_path}/daily.parquet")
        return str(tmp_path)

    return create_modified_copy


def test_predicts_tmax_for_every_day_outside_training_set(spark, data_dir):
    result_df = estimates.learn_missing_tmax(spark, data_dir)
    actual_df = result_df.selectExpr(
        "* EXCEPT (predicted_tmax)", "abs(predicted_tmax) < 1e6 AS finite"
    )
    expected_sql = f"""SELECT station_id, obs_date, tmin, tmax, true AS finite FROM {STATION_DAYS}
                   WHERE tmin IS NOT NULL AND (tmax IS NULL OR year(obs_date) >= 2017)"""
    assert_matches_sql(actual_df, expected_sql, data_dir)


def test_tmax_mae_beats_mean_range_baseline(maxima, training_dir):
    sql = f"SELECT avg(tmax - tmin) FROM {STATION_DAYS} WHERE year(obs_date) < 2017"
    [(mean_range,)] = fetch_rows(sql, training_dir)
    baseline_mae = (maxima.tmin + mean_range - maxima.tmax).abs().mean()
    assert (maxima.predicted_tmax - maxima.tmax).abs().mean() < 0.85 * baseline_mae


def test_held_out_tmax_does_not_leak(spark, maxima, altered):
    data_dir = altered(
        "element_value", "element = 'TMAX' AND date >= '2017'", "element_value + 90"
    )
    rerun_pdf = _to_sorted_pandas(estimates.learn_missing_tmax(spark, data_dir))
    np.testing.assert_allclose(
        rerun_pdf.predicted_tmax, maxima.predicted_tmax, atol=1e-6
    )


def test_forecasts_every_held_out_day_after_a_precipitation_reading(spark, data_dir):
    result_df = estimates.learn_next_day_rain(spark, data_dir)
    actual_df = result_df.selectExpr(
        *result_df.columns[:-1], "rain_probability BETWEEN 0 AND 1 AS valid"
    )
    expected_sql = (
        f"SELECT *, true AS valid FROM {RAIN_EXAMPLES_SQL} WHERE year(obs_date) >= 2017"
    )
    assert_matches_sql(actual_df, expected_sql, data_dir)


def test_forecast_brier_score_beats_base_rate_baseline(forecasts, training_dir):
    sql = (
        f"SELECT avg(is_wet::INT) FROM {RAIN_EXAMPLES_SQL} WHERE year(obs_date) < 2017"
    )
    [(wet_day_rate,)] = fetch_rows(sql, training_dir)
    baseline_brier = ((forecasts.is_wet - wet_day_rate) ** 2).mean()
    assert (
        (forecasts.is_wet - forecasts.rain_probability) ** 2
    ).mean() < 0.88 * baseline_brier


def test_forecasts_do_not_use_same_day_or_future_data(spark, forecasts, altered):
    data_dir = altered("element_value", "date >= '20170701'", "element_value + 50")
    rerun_pdf = _to_sorted_pandas(estimates.learn_next_day_rain(spark, data_dir))
    unaffected_mask = pd.to_datetime(forecasts.obs_date) <= "2017-07-01"
    assert unaffected_mask.any()
    np.testing.assert_allclose(
        rerun_pdf.rain_probability[unaffected_mask],
        forecasts.rain_probability[unaffected_mask],
        atol=1e-9,
    )


def test_scores_every_held_out_reading(spark, data_dir):
    result_df = estimates.learn_suspect_readings(spark, data_dir)
    actual_df = result_df.selectExpr(
        *result_df.columns[:-1], "suspicion BETWEEN 0 AND 1 AS valid"
    )
    expected_sql = f"""
        SELECT station_id, {OBS_DATE} AS obs_date, element, element_value,
               count(quality_flag) > 0 AS is_flagged, true AS valid
        FROM daily
        WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL
          AND element_value IS NOT NULL AND year(obs_date) >= 2017
        GROUP BY ALL"""
    assert_matches_sql(actual_df, expected_sql, data_dir)


def test_suspicion_scores_have_high_roc_auc(scores):
    num_flagged = scores.is_flagged.sum()
    u_statistic = (
        scores.suspicion.rank()[scores.is_flagged].sum()
        - num_flagged * (num_flagged + 1) / 2
    )
    assert num_flagged >= 50
    assert u_statistic / (num_flagged * (len(scores) - num_flagged)) > 0.9


def test_held_out_flags_do_not_leak(spark, scores, altered):
    data_dir = altered("quality_flag", "date >= '2017'", "NULL")
    rerun_pdf = _to_sorted_pandas(estimates.learn_suspect_readings(spark, data_dir))
    np.testing.assert_allclose(rerun_pdf.suspicion, scores.suspicion, atol=1e-9)


def test_assigns_zone_to_every_station_with_complete_profile(spark, data_dir):
    result_df = estimates.learn_climate_zones(spark, data_dir)
    actual_df = result_df.selectExpr(
        "station_id", "mean_temp", "zone BETWEEN 0 AND 5 AS valid"
    )
    expected_sql = f"SELECT station_id, list_avg(profile) AS mean_temp, true AS valid FROM {PROFILES_SQL}"
    assert_matches_sql(actual_df, expected_sql, data_dir)


def test_zones_are_compact_and_ordered_by_mean_temperature(spark, training_dir):
    zones = _to_sorted_pandas(
        estimates.learn_climate_zones(spark, training_dir)
    ).zone.to_numpy()
    sql = f"SELECT profile FROM {PROFILES_SQL} ORDER BY station_id"
    profiles = np.array([profile for (profile,) in fetch_rows(sql, training_dir)])

    assert set(zones) == set(range(6))
    centroids = np.array([profiles[zones == zone].mean(axis=0) for zone in range(6)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == zones).mean() >= 0.95
    assert ((profiles - centroids[zones]) ** 2).sum() < 0.35 * profiles.var(
        axis=0
    ).sum() * len(zones)
    assert (np.diff(centroids.mean(axis=1)) > 0).all()


@pytest.mark.parametrize("levels", [[5], [5, 9, 300], [0, 0.01, 0.1, 1, 10, 400]])
def test_assigns_one_zone_per_profile_when_few_are_distinct(spark, levels):
    daily_rows = [
        (f"{level}-{replica}", f"2016{month:02d}01", element, level)
        for level in levels
        for replica in range(3)
        for month in range(1, 13)
        for element in ("TMIN", "TMAX")
    ]
    zones_df = (
        assign_climate_zones(create_df(spark, "daily", daily_rows))
        .select("mean_temp", "zone")
        .distinct()
    )
    assert collect_sorted_rows(zones_df) == [
        (pytest.approx(level), zone) for zone, level in enumerate(levels)
    ]


def test_raises_if_every_kmeans_run_has_an_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [2, 0])
    daily_rows = [
        (f"S{level}", f"2016{month:02d}01", element, level)
        for level in (5, 90)
        for month in range(1, 13)
        for element in ("TMIN", "TMAX")
    ]
    with pytest.raises(RuntimeError, match="empty"):
        assign_climate_zones(create_df(spark, "daily", daily_rows))


def _to_sorted_pandas(df):
    key_columns = ("station_id", "obs_date", "element", "element_value")
    sort_columns = [name for name in df.columns if name in key_columns]
    return df.toArrow().to_pandas().sort_values(sort_columns, ignore_index=True)
