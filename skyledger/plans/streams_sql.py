"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from skyledger.plans.shared_sql import (
    OBS_DATE,
    PARSED_DAILY_LINES,
    QC_PASSED_READINGS,
    LATEST_UPDATES,
    YEAR,
    country_rainfall_sql,
)
from skyledger.schemas import OBSERVATION_COLUMNS

STREAM_ARCHIVE_INGEST = f"""
SELECT {YEAR} AS year, element, count(*) AS num_rows, sum(element_value) AS value_sum
FROM {PARSED_DAILY_LINES} GROUP BY ALL"""

STREAM_YEARLY_COUNTRY_RAINFALL = f"""
SELECT year, country_code, country_name, count(element_value) AS num_values,
       sum(element_value) AS total_rain, avg(element_value) AS avg_rain
FROM {country_rainfall_sql()} LEFT JOIN countries USING (country_code) GROUP BY ALL"""

STREAM_STATION_RECORDS = f"""
SELECT station_id, element,
       max(element_value) AS record_high,
       first(obs_date ORDER BY element_value DESC, obs_date) AS high_date,
       min(element_value) AS record_low,
       first(obs_date ORDER BY element_value, obs_date) AS low_date,
       max(obs_date) AS last_date
FROM {QC_PASSED_READINGS} GROUP BY ALL"""

STREAM_APPLY_UPDATES = f"""
SELECT {", ".join(OBSERVATION_COLUMNS)}, update_id
FROM {LATEST_UPDATES} WHERE change_kind <> 'delete'"""

STREAM_OVERDUE_TMAX = """
SELECT * FROM (
    SELECT station_id, date,
           min(received_at) FILTER (element = 'TMIN') AS tmin_received_at,
           min(received_at) FILTER (element = 'TMAX') AS tmax_received_at
    FROM daily_updates
    WHERE change_kind <> 'delete' AND station_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
ANTI JOIN (SELECT * FROM daily WHERE element = 'TMAX') USING (station_id, date)
WHERE tmin_received_at IS NOT NULL
  AND (tmax_received_at IS NULL
       OR epoch_us(tmax_received_at) - epoch_us(tmin_received_at) > 48 * 3600000000)"""

STREAM_DAILY_FEED_COUNTS = f"""
SELECT received_day, substr(station_id, 1, 2) AS country_code, count(*) AS num_updates,
       count(*) FILTER (change_kind = 'delete') AS num_deletes,
       count(*) FILTER (received_day - {OBS_DATE} > 2) AS num_late
FROM (SELECT DISTINCT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day
      FROM daily_updates)
GROUP BY ALL"""
