"""DuckDB reference queries for the observation profiling and data quality jobs."""

from skyledger.plans.shared_sql import (
    CORE_ELEMENTS_SQL,
    OBS_DATE,
    QC_PASSED_READINGS,
    YEAR,
    enriched_stations_sql,
)

_ORPHAN_PREDICATE = (
    "(station_id IS NULL OR station_id NOT IN (SELECT station_id FROM stations))"
)

TABLE_SHAPES = """
SELECT 'daily' AS table_name, count(*) AS num_rows, 8 AS num_columns FROM daily
UNION ALL SELECT 'stations', count(*), 9 FROM stations
UNION ALL SELECT 'inventory', count(*), 6 FROM inventory
UNION ALL SELECT 'countries', count(*), 2 FROM countries
UNION ALL SELECT 'states', count(*), 2 FROM states"""

FIRST_OBSERVATIONS = """
SELECT * FROM daily
ORDER BY date NULLS LAST, station_id NULLS LAST, element NULLS LAST, element_value NULLS LAST,
         measurement_flag NULLS LAST, quality_flag NULLS LAST, source_flag NULLS LAST,
         observation_time NULLS LAST
LIMIT 500"""

ENRICH_OBSERVATIONS = (
    f"SELECT * FROM daily LEFT JOIN {enriched_stations_sql()} USING (station_id)"
)

UNKNOWN_STATION_CHECK = f"""
SELECT count(DISTINCT station_id) AS num_observed_ids,
       count(DISTINCT station_id) FILTER (is_orphan) AS num_missing,
       count(DISTINCT station_id) FILTER (is_orphan) = 0 AS is_subset,
       count(*) FILTER (is_orphan) AS num_orphan_rows
FROM (SELECT station_id, {_ORPHAN_PREDICATE} AS is_orphan FROM daily)"""

ORPHAN_OBSERVATIONS = f"SELECT * FROM daily WHERE {_ORPHAN_PREDICATE}"

CORE_OBSERVATION_COUNTS = f"""
SELECT element, count(*) AS num_observations,
       CAST(rank() OVER (ORDER BY count(*)) AS INT) AS count_rank
FROM daily WHERE element IN {CORE_ELEMENTS_SQL} GROUP BY element"""

SPLIT_CORE_OBSERVATIONS = f"""
SELECT element, CASE WHEN element IN {CORE_ELEMENTS_SQL} THEN 'core' ELSE 'other' END AS element_group,
       count(*) AS num_rows, count(DISTINCT station_id) AS num_stations
FROM daily WHERE element IS NOT NULL GROUP BY element"""

DAILY_ELEMENT_SETS = """
SELECT station_id, date, list_sort(list(DISTINCT element)) AS elements,
       bool_or(element = 'TMIN') AS has_tmin, bool_or(element = 'TMAX') AS has_tmax
FROM daily WHERE element IN ('TMIN', 'TMAX') GROUP BY ALL"""

TMIN_WITHOUT_TMAX = """
SELECT station_id, date FROM daily WHERE element = 'TMIN'
EXCEPT SELECT station_id, date FROM daily WHERE element = 'TMAX'"""

NETWORK_STATIONS_MISSING_TMAX = f"""
SELECT station_id, gsn_flag, hcn_crn_flag, min(date) AS first_date, count(*) AS num_days
FROM stations JOIN ({TMIN_WITHOUT_TMAX}) USING (station_id)
WHERE gsn_flag = 'GSN' OR hcn_crn_flag IN ('HCN', 'CRN') GROUP BY ALL"""

MISSING_TMAX_BY_NETWORK = f"""
WITH members AS ({NETWORK_STATIONS_MISSING_TMAX})
SELECT flag_name, flag_value, count(*) AS num_stations, CAST(sum(num_days) AS BIGINT) AS num_days
FROM (SELECT 'gsn_flag' AS flag_name, gsn_flag AS flag_value, num_days FROM members
      UNION ALL SELECT 'hcn_crn_flag', hcn_crn_flag, num_days FROM members)
GROUP BY ALL"""

RECONCILE_INVENTORY = f"""
WITH claimed AS (
    SELECT station_id, element, min(first_year) AS claimed_first, max(last_year) AS claimed_last
    FROM inventory WHERE element IS NOT NULL GROUP BY ALL),
observed AS (
    SELECT station_id, element, min({YEAR}) AS observed_first, max({YEAR}) AS observed_last,
           count(*) AS n
    FROM daily WHERE station_id IS NOT NULL AND element IS NOT NULL AND {YEAR} IS NOT NULL
    GROUP BY ALL)
SELECT station_id, element, claimed_first, claimed_last, observed_first, observed_last,
       coalesce(n, 0) AS num_rows,
       CASE WHEN claimed.element IS NULL THEN 'not_in_inventory'
            WHEN n IS NULL THEN 'not_observed'
            WHEN observed_first < claimed_first OR observed_last > claimed_last THEN 'outside_range'
            ELSE 'within_range' END AS status
FROM claimed FULL JOIN observed USING (station_id, element)"""

REPEATED_OBSERVATIONS = """
SELECT station_id, date, element, count(*) AS num_rows,
       count(DISTINCT element_value) AS num_values, count(DISTINCT source_flag) AS num_sources,
       min(element_value) AS min_value, max(element_value) AS max_value,
       count(DISTINCT element_value) > 1 AS is_conflict
FROM daily WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

QUALITY_BY_SOURCE = f"""
SELECT CASE grouping(source_flag, year) WHEN 0 THEN 'source_year' WHEN 1 THEN 'source'
            ELSE 'all' END AS scope,
       source_flag, year, count(*) AS num_rows, count(quality_flag) AS num_flagged,
       count(*) - count(element_value) AS num_null_values,
       count(*) - count(obs_date) AS num_bad_dates, count(*) FILTER (is_orphan) AS num_orphans
FROM (SELECT *, {YEAR} AS year, {OBS_DATE} AS obs_date, {_ORPHAN_PREDICATE} AS is_orphan FROM daily)
GROUP BY ROLLUP (source_flag, year)"""

RECORD_COMPLETENESS = f"""
WITH days AS (
    SELECT DISTINCT station_id, element, CAST(year(obs_date) AS INT) AS year,
           dayofyear(obs_date) AS d, dayofyear(make_date(year(obs_date), 12, 31)) AS year_days
    FROM {QC_PASSED_READINGS}),
gaps AS (
    SELECT *, d - 1 - lag(d, 1, 0) OVER (PARTITION BY station_id, element, year ORDER BY d) AS gap
    FROM days)
SELECT station_id, element, year, CAST(count(*) AS INT) AS days_reported,
       count(*) / max(year_days) AS completeness,
       CAST(greatest(max(gap), max(year_days) - max(d)) AS INT) AS longest_gap
FROM gaps GROUP BY ALL"""

SCREEN_OBSERVATIONS = f"""
WITH days AS (
    SELECT station_id, {OBS_DATE} AS obs_date, element,
           if(element = 'TMIN', min(element_value), max(element_value)) AS element_value
    FROM daily
    WHERE station_id IS NOT NULL AND {OBS_DATE} IS NOT NULL AND element IN {CORE_ELEMENTS_SQL}
      AND element_value <> -9999
    GROUP BY 1, 2, 3),
temps AS (FROM days WHERE element IN ('TMIN', 'TMAX') AND element_value BETWEEN -900 AND 600),
medians AS (
    SELECT station_id, element, month(obs_date) AS month, median(element_value) AS median
    FROM temps GROUP BY ALL HAVING count(*) >= 20),
inverted AS (
    SELECT station_id, obs_date, true AS is_inverted FROM temps GROUP BY 1, 2
    HAVING max(element_value) FILTER (element = 'TMIN')
           > max(element_value) FILTER (element = 'TMAX')),
spikes AS (
    SELECT t.station_id, t.obs_date, t.element, true AS is_spike
    FROM temps t JOIN temps n USING (station_id, element)
    WHERE abs(t.obs_date - n.obs_date) = 1
    GROUP BY 1, 2, 3
    HAVING count(*) = 2 AND (min(t.element_value - n.element_value) >= 250
                             OR max(t.element_value - n.element_value) <= -250))
SELECT d.*,
       CASE WHEN d.element NOT IN ('TMIN', 'TMAX')
                 THEN if(element_value < 0, 'impossible', 'passed')
            WHEN element_value NOT BETWEEN -900 AND 600 THEN 'impossible'
            WHEN is_spike THEN 'spike'
            WHEN is_inverted THEN 'inverted'
            WHEN abs(element_value - median) > 200 THEN 'outlier'
            ELSE 'passed' END AS outcome
FROM days d
LEFT JOIN spikes USING (station_id, obs_date, element)
LEFT JOIN inverted USING (station_id, obs_date)
LEFT JOIN medians m
       ON m.station_id = d.station_id AND m.element = d.element AND m.month = month(d.obs_date)"""
