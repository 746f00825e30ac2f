"""DuckDB reference queries for the ingestion jobs."""

from skyledger.plans.shared_sql import (
    OBS_DATE,
    PARSED_DAILY_LINES,
    country_rainfall_sql,
    distance_km_sql,
    enriched_stations_sql,
    fixed_width_fields_sql,
)
from skyledger.schemas import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATE_LAYOUT,
    STATION_LAYOUT,
)

_COUNTRIES = f"(SELECT {fixed_width_fields_sql(COUNTRY_LAYOUT)} FROM country_lines)"
_STATES = f"(SELECT {fixed_width_fields_sql(STATE_LAYOUT)} FROM state_lines)"

LOAD_STATION_FILE = (
    f"SELECT {fixed_width_fields_sql(STATION_LAYOUT)} FROM station_lines"
)

LOAD_INVENTORY_FILE = (
    f"SELECT {fixed_width_fields_sql(INVENTORY_LAYOUT)} FROM inventory_lines"
)

LOAD_CODE_LISTS = f"""
SELECT 'countries' AS list_name, country_code AS code, country_name AS name FROM {_COUNTRIES}
UNION ALL SELECT 'states', * FROM {_STATES}"""

LOAD_DAILY_ARCHIVE = f"SELECT * FROM {PARSED_DAILY_LINES}"

COUNT_ARCHIVE_YEARS = """
WITH records AS (SELECT substr(file_name, 1, 4) AS y FROM daily_lines WHERE trim(line, ' ') <> '')
SELECT '2010' AS selection, count(*) AS num_observations FROM records WHERE y = '2010'
UNION ALL SELECT '2017', count(*) FROM records WHERE y = '2017'
UNION ALL SELECT '2010-2015', count(*) FROM records WHERE y BETWEEN '2010' AND '2015'
UNION ALL SELECT 'all', count(*) FROM records"""

BUILD_ENRICHED_STATIONS = "SELECT * FROM " + enriched_stations_sql(
    f"(SELECT * FROM ({LOAD_STATION_FILE}) WHERE station_id IS NOT NULL)",
    f"(SELECT country_code, min(country_name) AS country_name FROM {_COUNTRIES} GROUP BY 1)",
    f"(SELECT state_code, min(state_name) AS state_name FROM {_STATES} GROUP BY 1)",
    f"({LOAD_INVENTORY_FILE})",
)

RUN_FULL_ANALYSIS = f"""
WITH listed AS (
    SELECT * FROM (SELECT {fixed_width_fields_sql(STATION_LAYOUT)}, line FROM station_lines)
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line) = 1),
national AS (SELECT * FROM listed WHERE station_id LIKE 'NZ%'),
located AS (SELECT * FROM national WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
observed AS {PARSED_DAILY_LINES},
yearly AS (
    SELECT year, country_code, avg(element_value) AS avg_rain
    FROM {country_rainfall_sql("observed", "listed")} GROUP BY ALL)
SELECT 'stations' AS export_name, count(*) AS num_rows FROM listed
UNION ALL SELECT 'countries', count(DISTINCT country_code) FROM {_COUNTRIES}
UNION ALL SELECT 'states', count(DISTINCT state_code) FROM {_STATES}
UNION ALL SELECT 'station_pairs', count(*)
    FROM located a JOIN located b ON a.station_id < b.station_id WHERE {distance_km_sql("a", "b")} > 1
UNION ALL SELECT 'temperatures', count(*)
    FROM observed JOIN national USING (station_id) WHERE element IN ('TMIN', 'TMAX')
UNION ALL SELECT 'total_rainfall', count(*) FROM (SELECT DISTINCT country_code FROM yearly)
UNION ALL SELECT 'yearly_rainfall', count(*) FROM yearly
UNION ALL SELECT 'trimmed_rainfall', count(*)
    FROM (SELECT DISTINCT country_code FROM yearly WHERE avg_rain > 0 AND avg_rain < 77)"""

VALIDATE_AND_STORE_ARCHIVE = rf"""
SELECT file_name,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN f[1] = '' OR f[2] = '' OR f[3] = '' THEN 'missing_key'
            WHEN {OBS_DATE} IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
            WHEN f[1] NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
            ELSE 'accepted' END AS outcome,
       count(*) AS num_lines
FROM (SELECT *, string_split(line, ',') AS f, split_part(line, ',', 2) AS date FROM daily_lines)
GROUP BY 1, 2"""
