"""DuckDB SQL fragments shared by the reference queries."""

from skyledger.schemas import Layout

CORE_ELEMENTS_SQL = "('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')"


def as_int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN CAST({text} AS INT) END"


def as_double(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN CAST({text} AS DOUBLE) END"


def fixed_width_fields_sql(layout: Layout) -> str:
    converters = {"string": str, "int": as_int, "double": as_double}
    return ", ".join(
        converters[dtype](f"nullif(trim(substr(line, {start}, {width}), ' '), '')")
        + f" AS {name}"
        for name, start, width, dtype in layout
    )


def distance_km_sql(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2))))"""


YEAR = as_int("substr(date, 1, 4)")

OBS_DATE = """
    CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date >= '0001'
         THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"""

GEOLOCATED_STATIONS = (
    "(SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"
)

PARSED_DAILY_LINES = f"""(
    SELECT nullif(f[1], '') AS station_id, nullif(f[2], '') AS date, nullif(f[3], '') AS element,
           {as_double("f[4]")} AS element_value, nullif(f[5], '') AS measurement_flag,
           nullif(f[6], '') AS quality_flag, nullif(f[7], '') AS source_flag,
           nullif(f[8], '') AS observation_time
    FROM (SELECT string_split(line, ',') AS f FROM daily_lines WHERE trim(line, ' ') <> ''))"""

QC_PASSED_READINGS = f"""(
    SELECT station_id, {OBS_DATE} AS obs_date, element, element_value
    FROM daily
    WHERE station_id IS NOT NULL AND {OBS_DATE} IS NOT NULL AND element IN {CORE_ELEMENTS_SQL}
      AND element_value IS NOT NULL AND quality_flag IS NULL)"""

STATION_DAYS = f"""(
    SELECT station_id, obs_date,
           max(element_value) FILTER (element = 'TMAX') AS tmax,
           min(element_value) FILTER (element = 'TMIN') AS tmin,
           max(element_value) FILTER (element = 'PRCP') AS prcp,
           max(element_value) FILTER (element = 'SNOW') AS snow,
           max(element_value) FILTER (element = 'SNWD') AS snwd
    FROM {QC_PASSED_READINGS} GROUP BY ALL)"""

LATEST_UPDATES = """(
    SELECT * FROM daily_updates
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, date, element ORDER BY update_id DESC) = 1)
"""


def inventory_coverage_sql(inventory: str = "inventory") -> str:
    return f"""(
    SELECT station_id,
           min(first_year) FILTER (element IS NOT NULL) AS first_year,
           max(last_year) FILTER (element IS NOT NULL) AS last_year,
           count(DISTINCT element) AS all_elem_count,
           nullif(count(DISTINCT element) FILTER (element IN {CORE_ELEMENTS_SQL}), 0) AS core_elem_count,
           nullif(count(DISTINCT element) FILTER (element NOT IN {CORE_ELEMENTS_SQL}), 0) AS other_elem_count
    FROM {inventory} GROUP BY station_id)"""


def enriched_stations_sql(
    stations: str = "stations",
    countries: str = "countries",
    states: str = "states",
    inventory: str = "inventory",
) -> str:
    return f"""(
    SELECT s.station_id, s.state_code, substr(s.station_id, 1, 2) AS country_code, s.latitude,
           s.longitude, s.elevation, s.name, s.gsn_flag, s.hcn_crn_flag, s.wmo_id, c.country_name,
           t.state_name, i.core_elem_count, i.other_elem_count, i.all_elem_count, i.first_year,
           i.last_year
    FROM {stations} s
    LEFT JOIN {countries} c ON c.country_code = substr(s.station_id, 1, 2)
    LEFT JOIN {states} t ON t.state_code = s.state_code
    LEFT JOIN {inventory_coverage_sql(inventory)} i ON i.station_id = s.station_id)"""


def country_rainfall_sql(daily: str = "daily", stations: str = "stations") -> str:
    """Return a subquery of PRCP readings with year and country (null for unmatched stations)."""
    return f"""(
    SELECT {YEAR} AS year, substr(s.station_id, 1, 2) AS country_code, d.station_id, element_value,
           quality_flag
    FROM {daily} d LEFT JOIN {stations} s ON s.station_id = d.station_id
    WHERE element = 'PRCP')"""
