"""Test station enrichment, filtering and counts on small datasets with known results."""

import pytest

from skyledger.operators import census, enrichment, inventory
from tests.made_up import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def entries(spark):
    rows = [
        *[
            ("US1", element, 2010, 2017)
            for element in ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
        ],
        ("US1", "TAVG", 2012, None),
        *[("CA2", "PRCP", 2017, 2020)] * 2,
        ("CA2", None, 1900, 2050),
        ("RQ3", "prcp", 2010, 2020),
        ("unlisted", None, 2000, 2001),
    ]
    return create_df(
        spark,
        "inventory",
        [(station_id, None, None, *rest) for station_id, *rest in rows],
    )


@pytest.fixture(scope="module")
def states(spark):
    return create_df(spark, "states", [("AK", "Alaska"), ("BC", "British Columbia")])


@pytest.fixture(scope="module")
def enriched(spark, states, entries):
    station_rows = [
        ("US1", 0.0, 0.0, None, "AK", "a", "GSN", "HCN", "00001"),
        ("CA2", -0.1, 0.0, None, "BC", "b", "gsn", "CRN", "     "),
        ("RQ3", None, None, None, None, "c", "GSN", None, None),
        ("ZZ4", 5.0, 0.0, None, "??", "d", None, None, "00001"),
    ]
    country_rows = [
        ("US", "United States"),
        ("CA", "Canada"),
        ("RQ", "Puerto Rico [United States]"),
    ]
    return enrichment.enrich_stations(
        create_df(spark, "stations", station_rows),
        create_df(spark, "countries", country_rows),
        states,
        entries,
    )


def ids(stations_df):
    return [
        station_id
        for (station_id,) in collect_sorted_rows(stations_df.select("station_id"))
    ]


def test_enrichment_leaves_unmatched_names_and_counts_null(enriched):
    assert collect_sorted_rows(
        enriched.select("station_id", *enriched.columns[-7:])
    ) == [
        ("CA2", "Canada", "British Columbia", 1, None, 1, 2017, 2020),
        ("RQ3", "Puerto Rico [United States]", None, None, 1, 1, 2010, 2020),
        ("US1", "United States", "Alaska", 5, 1, 6, 2010, 2017),
        ("ZZ4", *[None] * 7),
    ]


def test_attaches_state_names_only_for_given_country(enriched, states):
    result_df = enrichment.attach_state_for_country(
        enriched.drop("state_name"), states, "CA"
    )
    assert result_df.count() == 4
    assert ids(result_df.dropna(subset=["state_name"])) == ["CA2"]


def test_inventory_aggregations_include_only_applicable_stations(entries):
    expected_spans = [("CA2", 2017, 2020), ("RQ3", 2010, 2020), ("US1", 2010, 2017)]
    assert (
        collect_sorted_rows(inventory.get_station_year_spans(entries)) == expected_spans
    )
    expected_counts = [("CA2", 1), ("RQ3", 1), ("US1", 6), ("unlisted", 0)]
    assert (
        collect_sorted_rows(inventory.count_elements_per_station(entries))
        == expected_counts
    )
    assert collect_sorted_rows(inventory.count_core_elements_per_station(entries)) == [
        ("CA2", 1),
        ("US1", 5),
    ]
    assert collect_sorted_rows(inventory.count_other_elements_per_station(entries)) == [
        ("RQ3", 1),
        ("US1", 1),
    ]
    assert ids(inventory.find_stations_with_all_core_elements(entries)) == ["US1"]


def test_finds_single_element_stations(enriched, entries):
    assert ids(inventory.find_single_element_stations(enriched, entries)) == ["CA2"]
    assert ids(inventory.find_single_element_stations(enriched, entries, "TAVG")) == []


@pytest.mark.parametrize(
    "select, expected",
    [
        (census.stations_missing_wmo, ["CA2", "RQ3"]),
        (census.stations_in_any_network, ["CA2", "RQ3", "US1"]),
        (census.stations_in_multiple_networks, ["US1"]),
        (census.southern_stations, ["CA2"]),
        (census.stations_by_country_name, ["RQ3", "US1"]),
        (census.territory_stations, ["RQ3"]),
        (census.stations_by_year, ["CA2", "US1"]),
    ],
)
def test_filters_return_expected_stations(enriched, select, expected):
    assert ids(select(enriched)) == expected


def test_station_is_active_between_first_and_last_year(enriched):
    assert ids(census.stations_by_year(enriched, 2018, mode="active")) == ["CA2", "RQ3"]


def test_error_messages_include_invalid_argument(enriched):
    with pytest.raises(ValueError, match="open"):
        census.stations_by_year(enriched, mode="open")
    with pytest.raises(ValueError, match="USA"):
        census.filter_stations_by_country(enriched, "USA")
