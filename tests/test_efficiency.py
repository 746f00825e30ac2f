"""Physical plan tests for column pruning, predicate pushdown, and scan and shuffle counts."""

import re

import pytest

from skyledger.plans.catalog import JOBS
from tests.plans import get_physical_plan


def find_table_scans(plan, table):
    return [block for block in plan.split("\n\n") if f"/{table}.parquet" in block]


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("core_observation_counts", "element", 2),
        ("unknown_station_check", "station_id", 2),
        ("tmin_without_tmax", "station_id date element", 1),
        ("yearly_mean_temperature", "station_id date element element_value", 1),
        ("rainfall_observations", "station_id date element element_value", 0),
        (
            "record_completeness",
            "station_id date element element_value quality_flag",
            1,
        ),
        ("heat_waves", "station_id date element element_value quality_flag", 2),
        ("longest_dry_spells", "station_id date element element_value quality_flag", 2),
        (
            "repeated_observations",
            "station_id date element element_value source_flag",
            2,
        ),
        # Sketches are merged in two stages; only the sketches are shuffled.
        ("approx_reporting_stations", "station_id date element", 2),
        ("approx_element_quartiles", "date element element_value", 2),
    ],
)
def test_daily_table_is_scanned_once_with_column_pruning(
    spark, sample_dir, name, columns, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    [scan] = find_table_scans(plan, "daily")
    assert re.findall(r"(\w+):\w+", scan.split("ReadSchema: ")[1]) == columns.split()
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_country_and_element_filters_are_pushed_down(spark, sample_dir):
    [scan] = find_table_scans(
        get_physical_plan(JOBS["daily_mean_temperature"](spark, sample_dir)), "daily"
    )
    assert "StringStartsWith(station_id,NZ)" in scan
    assert "In(element, [TMAX,TMIN])" in scan


def test_enrichment_scans_inventory_once(spark, sample_dir):
    plan = get_physical_plan(JOBS["enriched_stations"](spark, sample_dir))
    assert len(find_table_scans(plan, "inventory")) == 1
    assert "Expand" not in plan
