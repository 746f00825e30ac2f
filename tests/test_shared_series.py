"""Test that stations share their neighbours' time series, regardless of region boundaries."""

from skyledger.spatial import homogenization
from tests.made_up import create_df, collect_sorted_rows
from tests.plans import count_shuffled_rows


def test_monthly_rows_are_not_shuffled_once_per_neighbour(spark, monkeypatch):
    monkeypatch.setattr(homogenization, "MONTHS_PER_REGION", 50)
    # Synthetic stations: station n always reports the value n and starts a year after station n - 1.
    years_by_station = {n: range(1950 + n, 1990 + n) for n in range(9)}
    stations_df = create_df(
        spark, "stations", [(f"s{n}", 45 + 0.1 * n, 10.0) for n in years_by_station]
    )
    daily_rows = [
        (f"s{n}", f"{year}0101", element, n)
        for n in years_by_station
        for year in years_by_station[n]
        for element in ("TMIN", "TMAX")
    ]
    captured_rows = []
    original_steps = homogenization._steps

    def spy_steps(comparisons, test):
        captured_rows.extend(
            collect_sorted_rows(
                comparisons.select("station_id", "neighbour_id", "time", "d")
            )
        )
        return original_steps(comparisons, test)

    monkeypatch.setattr(homogenization, "_steps", spy_steps)
    breaks_df = homogenization.detect_breaks(
        create_df(spark, "daily", daily_rows), stations_df
    )
    assert max(count_shuffled_rows(breaks_df)) <= 9 * 40
    expected = [
        (
            (f"s{a}", None, 12 * year, a)
            if a == b
            else (f"s{a}", f"s{b}", 12 * year, a - b)
        )
        for a in years_by_station
        for b in years_by_station
        for year in set(years_by_station[a]) & set(years_by_station[b])
    ]
    assert (len(captured_rows), set(captured_rows)) == (len(expected), set(expected))
