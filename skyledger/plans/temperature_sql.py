"""DuckDB reference queries for the temperature jobs."""

from skyledger.plans.shared_sql import GEOLOCATED_STATIONS, OBS_DATE, STATION_DAYS, YEAR

_ANOMALIES = f"""(
    SELECT station_id, year, mean_temp - avg(mean_temp) OVER same_month AS anomaly
    FROM (SELECT station_id, CAST(year(obs_date) AS INT) AS year, month(obs_date) AS month,
                 avg((tmax + tmin) / 2) AS mean_temp
          FROM {STATION_DAYS} WHERE tmax + tmin IS NOT NULL GROUP BY ALL)
    WINDOW same_month AS (PARTITION BY station_id, month)
    QUALIFY count(*) OVER same_month >= 3)"""

EXPORT_COUNTRY_TEMPERATURES = f"""
SELECT d.*, 'NZ' AS country_code, s.name, {YEAR} AS year
FROM daily d JOIN stations s ON s.station_id = d.station_id
WHERE d.station_id LIKE 'NZ%' AND element IN ('TMIN', 'TMAX')"""

STATION_TEMPERATURE_SERIES = f"""
SELECT station_id, name, element,
       row_number() OVER (PARTITION BY station_id, element
                          ORDER BY obs_date NULLS LAST, element_value NULLS LAST) AS seq,
       obs_date, element_value
FROM (SELECT *, {OBS_DATE} AS obs_date FROM ({EXPORT_COUNTRY_TEMPERATURES}))"""

YEARLY_MEAN_TEMPERATURE = f"""
SELECT year, count(element_value) AS num_values, avg(element_value) AS avg_temp,
       avg(element_value) FILTER (element = 'TMIN') AS avg_tmin,
       avg(element_value) FILTER (element = 'TMAX') AS avg_tmax
FROM ({EXPORT_COUNTRY_TEMPERATURES}) GROUP BY year"""

DAILY_MEAN_TEMPERATURE = f"""
SELECT {OBS_DATE} AS obs_date, element, count(element_value) AS num_values,
       avg(element_value) AS avg_temp
FROM ({EXPORT_COUNTRY_TEMPERATURES}) GROUP BY ALL"""

STATION_DAY_TABLE = f"""
SELECT *, tmax - tmin AS temp_range, coalesce(tmax - tmin < 0, false) AS is_inverted
FROM {STATION_DAYS}"""

MONTHLY_STATION_SUMMARY = f"""
SELECT station_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       CAST(count(tmax) AS INT) AS tmax_days, CAST(count(tmin) AS INT) AS tmin_days,
       CAST(count(prcp) AS INT) AS rain_days, avg(tmax) AS avg_tmax, max(tmax) AS highest_tmax,
       avg(tmin) AS avg_tmin, min(tmin) AS lowest_tmin, sum(prcp) AS total_rain,
       CAST(count(*) FILTER (prcp >= 10) AS INT) AS wet_days,
       CAST(count(*) FILTER (tmin < 0) AS INT) AS frost_days
FROM {STATION_DAYS} WHERE coalesce(tmax, tmin, prcp) IS NOT NULL GROUP BY ALL"""

TEMPERATURE_ANOMALY_GRID = f"""
SELECT CAST(floor(latitude / 5) * 5 AS INT) AS cell_lat,
       CAST(floor(longitude / 5) * 5 AS INT) AS cell_lon, year,
       count(DISTINCT station_id) AS num_stations, count(*) AS num_months,
       avg(anomaly) AS avg_anomaly
FROM {_ANOMALIES} JOIN {GEOLOCATED_STATIONS} USING (station_id) GROUP BY ALL"""

STATION_TEMPERATURE_TRENDS = f"""
SELECT station_id, count(*) AS num_months, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(anomaly, year) AS trend_per_decade
FROM {_ANOMALIES} GROUP BY station_id HAVING count(*) >= 12"""

HEAT_WAVES = f"""
WITH days AS (
    SELECT station_id, obs_date, tmax,
           count(*) OVER (PARTITION BY station_id ORDER BY tmax) AS at_or_below,
           count(*) OVER (PARTITION BY station_id) AS n
    FROM {STATION_DAYS} WHERE tmax IS NOT NULL),
thresholds AS (
    SELECT station_id, min(tmax) AS threshold FROM days WHERE 10 * at_or_below >= 9 * n GROUP BY 1),
hot AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INT)
                  AS run
    FROM days JOIN thresholds USING (station_id) WHERE tmax > threshold)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INT) AS num_days, threshold, max(tmax) AS peak_tmax
FROM hot GROUP BY station_id, threshold, run HAVING count(*) >= 3"""
