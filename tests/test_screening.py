"""Test that screening bounds the number of readings per task, regardless of archive size."""

from skyledger.operators import screening
from tests.made_up import create_df, collect_sorted_rows
from tests.plans import get_largest_task_share, count_shuffled_rows


def test_task_count_scales_with_input_and_hot_station_is_preaggregated(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "READINGS_PER_TASK", 100)
    # Synthetic data: many stations with one reading each, and a hot station with many for one day.
    regular_rows = [(f"s{n:04d}", "20170101", "PRCP", n) for n in range(1000)]
    hot_key_rows = [
        ("busy", "20170101", element, n)
        for n in range(500)
        for element in ("TMIN", "TMAX")
    ]
    screened_df = screening.screen_observations(
        create_df(spark, "daily", regular_rows + hot_key_rows)
    )
    assert get_largest_task_share(screened_df) < 0.1
    assert sum(count_shuffled_rows(screened_df)) < 1.1 * len(regular_rows)
    assert collect_sorted_rows(screened_df.drop("obs_date")) == [
        ("busy", "TMAX", 499, "passed"),
        ("busy", "TMIN", 0, "passed"),
        *[
            (station_id, element, value, "passed")
            for station_id, _, element, value in regular_rows
        ],
    ]
