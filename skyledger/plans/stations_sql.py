"""DuckDB reference queries for the station and inventory jobs."""

from skyledger.plans.shared_sql import (
    CORE_ELEMENTS_SQL,
    inventory_coverage_sql,
    enriched_stations_sql,
)

_LOCATION_COLUMNS = "station_id, name, latitude, longitude, country_code, country_name"

ENRICHED_STATIONS = f"SELECT * FROM {enriched_stations_sql()}"

STATION_CENSUS = f"""
SELECT count(*) AS num_stations,
       count(*) FILTER (coalesce(trim(wmo_id, ' '), '') = '') AS num_missing_wmo,
       count(*) FILTER (first_year = 2017 OR last_year = 2017) AS num_boundary_2017,
       count(*) FILTER (gsn_flag = 'GSN') AS num_gsn,
       count(*) FILTER (hcn_crn_flag = 'HCN') AS num_hcn,
       count(*) FILTER (hcn_crn_flag = 'CRN') AS num_crn,
       count(*) FILTER (gsn_flag = 'GSN' OR hcn_crn_flag IN ('HCN', 'CRN')) AS num_any_network,
       count(*) FILTER (gsn_flag = 'GSN' AND hcn_crn_flag IN ('HCN', 'CRN')) AS num_multi_network,
       count(*) FILTER (latitude < 0) AS num_southern,
       count(*) FILTER (contains(country_name, 'United States')) AS num_us_named,
       count(*) FILTER (contains(country_name, 'United States') AND country_code <> 'US')
           AS num_us_territory
FROM {enriched_stations_sql()}"""

EXPORT_COUNTRY_STATION_COUNTS = """
SELECT country_code, country_name, nullif(count(DISTINCT station_id), 0) AS num_stations
FROM countries LEFT JOIN stations ON substr(station_id, 1, 2) = country_code GROUP BY ALL"""

EXPORT_STATE_STATION_COUNTS = """
SELECT state_code, state_name, nullif(count(DISTINCT station_id), 0) AS num_stations
FROM states LEFT JOIN stations USING (state_code) GROUP BY ALL"""

WMO_ID_FREQUENCY = """
SELECT nullif(trim(wmo_id, ' '), '') AS wmo_id, count(*) AS num_stations,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS count_rank
FROM stations GROUP BY 1"""

STATIONS_MISSING_WMO = f"""
SELECT {_LOCATION_COLUMNS} FROM {enriched_stations_sql()} WHERE coalesce(trim(wmo_id, ' '), '') = ''"""

ATTACH_US_STATE_NAMES = f"""
SELECT station_id, name, country_code, country_name, state_code,
       CASE WHEN country_code = 'US' THEN state_name END AS state_name
FROM {enriched_stations_sql()}"""

STATION_INVENTORY_SUMMARY = f"SELECT * FROM {inventory_coverage_sql()}"

CORE_INVENTORY_COUNTS = f"""
SELECT element, count(*) AS num_rows, count(DISTINCT station_id) AS num_stations
FROM inventory WHERE element IN {CORE_ELEMENTS_SQL} GROUP BY element"""

STATIONS_WITH_ALL_CORE = f"""
SELECT station_id, core_elem_count FROM {inventory_coverage_sql()} WHERE core_elem_count = 5"""

PRECIPITATION_ONLY_STATIONS = f"""
SELECT station_id, name, country_code, first_year, last_year FROM {enriched_stations_sql()}
WHERE all_elem_count = 1
  AND station_id IN (SELECT station_id FROM inventory WHERE element = 'PRCP')"""

STATION_ELEMENTS = f"""
SELECT e.*, i.element FROM {enriched_stations_sql()} e LEFT JOIN inventory i ON i.station_id = e.station_id"""

STATIONS_BY_YEAR = f"""
SELECT station_id, name, first_year, last_year,
       coalesce(first_year = 2017 OR last_year = 2017, false) AS is_boundary,
       coalesce(first_year <= 2017 AND last_year >= 2017, false) AS is_active
FROM {enriched_stations_sql()} WHERE is_boundary OR is_active"""

STATIONS_PER_NETWORK_FLAG = """
SELECT flag_name, nullif(trim(flag, ' '), '') AS flag_value,
       count(DISTINCT station_id) AS num_stations
FROM (SELECT station_id, 'gsn_flag' AS flag_name, gsn_flag AS flag FROM stations
      UNION ALL SELECT station_id, 'hcn_crn_flag', hcn_crn_flag FROM stations)
GROUP BY ALL"""

STATIONS_IN_MULTIPLE_NETWORKS = f"""
SELECT {_LOCATION_COLUMNS}, gsn_flag, hcn_crn_flag FROM {enriched_stations_sql()}
WHERE gsn_flag = 'GSN' AND hcn_crn_flag IN ('HCN', 'CRN')"""

SOUTHERN_STATIONS = (
    f"SELECT {_LOCATION_COLUMNS} FROM {enriched_stations_sql()} WHERE latitude < 0"
)

TERRITORY_STATIONS = f"""
SELECT {_LOCATION_COLUMNS} FROM {enriched_stations_sql()}
WHERE contains(country_name, 'United States') AND country_code <> 'US'"""

ACTIVE_STATIONS_PER_YEAR = f"""
SELECT country_code, CAST(y AS INT) AS year, count(*) AS num_active,
       count(*) FILTER (y = first_year) AS num_opened, count(*) FILTER (y = last_year) AS num_closed
FROM (SELECT *, unnest(generate_series(first_year, last_year)) AS y FROM {enriched_stations_sql()})
GROUP BY ALL"""
