"""DuckDB reference queries for the first run of each table update job."""

from skyledger.plans.loading_sql import LOAD_STATION_FILE
from skyledger.plans.shared_sql import LATEST_UPDATES, country_rainfall_sql
from skyledger.schemas import OBSERVATION_COLUMNS

MERGE_DAILY_UPDATES = f"""
SELECT daily.*, CAST(NULL AS BIGINT) AS update_id
FROM daily ANTI JOIN {LATEST_UPDATES} USING (station_id, date, element)
UNION ALL
SELECT {", ".join(OBSERVATION_COLUMNS)}, update_id
FROM {LATEST_UPDATES} WHERE change_kind <> 'delete'"""

MERGE_STATION_EDITION = f"""
WITH edition AS (SELECT DISTINCT * FROM ({LOAD_STATION_FILE}) WHERE station_id IS NOT NULL),
verdicts AS (
    SELECT station_id,
           CASE WHEN station_id IN (SELECT station_id FROM edition GROUP BY 1 HAVING count(*) > 1)
                     THEN 'conflict'
                WHEN station_id NOT IN (SELECT station_id FROM edition) THEN 'absent'
                WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'added'
                WHEN station_id IN (SELECT station_id FROM (FROM edition INTERSECT FROM stations))
                     THEN 'unchanged'
                ELSE 'changed' END AS status
    FROM (SELECT station_id FROM stations UNION SELECT station_id FROM edition))
SELECT edition.*, status FROM verdicts JOIN edition USING (station_id)
WHERE status IN ('added', 'changed')
UNION ALL
SELECT station_id, stations.* EXCLUDE (station_id), status
FROM verdicts LEFT JOIN stations USING (station_id) WHERE status NOT IN ('added', 'changed')"""

REFRESH_YEARLY_RAINFALL = f"""
SELECT year, country_code,
       count(element_value) FILTER (is_old) AS old_count,
       avg(element_value) FILTER (is_old) AS old_avg_rain,
       count(element_value) FILTER (NOT is_old) AS new_count,
       avg(element_value) FILTER (NOT is_old) AS new_avg_rain
FROM (SELECT *, true AS is_old FROM {country_rainfall_sql()}
      UNION ALL SELECT *, false FROM {country_rainfall_sql(f"({MERGE_DAILY_UPDATES})")})
GROUP BY ALL"""

OBSERVATION_HISTORY = f"""
WITH keyed AS (
    SELECT DISTINCT *, (station_id, date, element) AS key FROM daily_updates
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL),
effective AS (
    FROM keyed u ANTI JOIN keyed v
    ON u.key = v.key AND v.update_id > u.update_id AND v.received_at <= u.received_at),
firsts AS (
    SELECT station_id, date, element, min(received_at) AS valid_to FROM effective GROUP BY ALL)
SELECT {", ".join(OBSERVATION_COLUMNS)}, update_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY key ORDER BY update_id) AS valid_to
FROM effective QUALIFY change_kind <> 'delete'
UNION ALL
SELECT daily.*, NULL, NULL, valid_to
FROM daily LEFT JOIN firsts USING (station_id, date, element)"""

# A point-in-time read of the history must match a merge of the updates received up to that time.
ARCHIVE_AS_OF = f"""
WITH received AS (FROM daily_updates WHERE epoch(received_at) <= epoch(TIMESTAMP '2018-01-05'))
FROM (WITH daily_updates AS (FROM received) {MERGE_DAILY_UPDATES})"""
