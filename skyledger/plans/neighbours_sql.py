"""DuckDB reference queries for the geospatial station jobs.

These queries compute pairwise distances by brute force and are meant for testing on small tables.
"""

from skyledger.plans.shared_sql import (
    GEOLOCATED_STATIONS,
    STATION_DAYS,
    distance_km_sql,
)

_ALL_PAIRS = f"""(
    SELECT a.station_id AS station_id1, a.latitude AS lat1, a.longitude AS lon1, a.name AS name1,
           b.station_id AS station_id2, b.latitude AS lat2, b.longitude AS lon2, b.name AS name2,
           {distance_km_sql("a", "b")} AS distance
    FROM {GEOLOCATED_STATIONS} a JOIN {GEOLOCATED_STATIONS} b ON a.station_id <> b.station_id)"""

EXPORT_STATION_PAIR_DISTANCES = f"""
SELECT * FROM {_ALL_PAIRS}
WHERE station_id1 LIKE 'NZ%' AND station_id2 LIKE 'NZ%' AND station_id1 < station_id2
  AND distance > 1"""

CLOSEST_PAIR_PER_COUNTRY = f"""
SELECT substr(station_id1, 1, 2) AS country_code, station_id1, station_id2, distance
FROM {_ALL_PAIRS}
WHERE country_code = substr(station_id2, 1, 2) AND station_id1 < station_id2 AND distance > 1
QUALIFY row_number() OVER (PARTITION BY country_code
                           ORDER BY round(distance * 1000), station_id1, station_id2) = 1"""

NEAREST_STATIONS = f"""
SELECT station_id1 AS station_id,
       CAST(row_number() OVER (PARTITION BY station_id1
                               ORDER BY round(distance * 1000), station_id2) AS INT)
           AS neighbour_rank,
       station_id2 AS neighbour_id, distance
FROM {_ALL_PAIRS} QUALIFY neighbour_rank <= 5"""

STATION_PROXIMITY_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_id1, station_id2 FROM {_ALL_PAIRS} WHERE distance <= 10),
reachable(station_id, other) AS (
    SELECT station_id, station_id FROM stations
    UNION SELECT station_id, station_id2 FROM reachable JOIN links ON other = station_id1)
SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1"""

FILL_TMAX_FROM_NEIGHBOURS = f"""
WITH days AS (SELECT * FROM {STATION_DAYS} WHERE tmin IS NOT NULL),
near AS MATERIALIZED (SELECT * FROM {_ALL_PAIRS} WHERE distance <= 25),
donors AS (
    SELECT station_id1 AS station_id, obs_date, tmax - tmin AS temp_range,
           1 / greatest(distance, 1) AS weight
    FROM near JOIN days ON days.station_id = station_id2 WHERE tmax IS NOT NULL)
SELECT station_id, obs_date, tmin, count(weight) AS num_donors,
       tmin + sum(weight * temp_range) / sum(weight) AS estimated_tmax
FROM days LEFT JOIN donors USING (station_id, obs_date)
WHERE tmax IS NULL GROUP BY station_id, obs_date, tmin"""

PAIR_TEMPERATURE_CORRELATION = f"""
WITH days AS (SELECT * FROM {STATION_DAYS} WHERE tmax IS NOT NULL),
near AS MATERIALIZED (
    SELECT * FROM {_ALL_PAIRS} WHERE distance <= 25 AND station_id1 < station_id2)
SELECT station_id1, station_id2, distance, count(*) AS num_days,
       avg(a.tmax - b.tmax) AS mean_difference,
       CASE WHEN count(DISTINCT a.tmax) > 1 AND count(DISTINCT b.tmax) > 1
            THEN corr(a.tmax, b.tmax) END AS correlation
FROM near JOIN days a ON a.station_id = station_id1
JOIN days b ON b.station_id = station_id2 AND b.obs_date = a.obs_date
GROUP BY station_id1, station_id2, distance HAVING count(*) >= 30"""

RAINFALL_GRID_INTERPOLATION = f"""
WITH cells AS (
    SELECT CAST(i // 360 - 90 AS INT) AS cell_lat, CAST(i % 360 - 180 AS INT) AS cell_lon,
           cell_lat + 0.5::DOUBLE AS latitude, cell_lon + 0.5::DOUBLE AS longitude
    FROM range(180 * 360) AS numbers(i)),
near AS MATERIALIZED (
    SELECT station_id, cell_lat, cell_lon, {distance_km_sql("s", "c")} AS distance
    FROM {GEOLOCATED_STATIONS} s JOIN cells c ON c.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE distance <= 100),
means AS (
    SELECT station_id, CAST(year(obs_date) AS INT) AS year, avg(prcp) AS rain
    FROM {STATION_DAYS} WHERE prcp IS NOT NULL GROUP BY ALL)
SELECT cell_lat, cell_lon, year, count(*) AS num_stations,
       sum(rain / pow(greatest(distance, 1), 2)) / sum(1 / pow(greatest(distance, 1), 2))
           AS avg_rain
FROM near JOIN means USING (station_id) GROUP BY ALL"""

REGIONAL_RAIN_EVENTS = f"""
WITH RECURSIVE heavy AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY obs_date, station_id) AS id, station_id, obs_date, prcp,
           latitude, longitude
    FROM {STATION_DAYS} JOIN {GEOLOCATED_STATIONS} USING (station_id) WHERE prcp >= 100),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM heavy a JOIN heavy b ON b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1
    WHERE {distance_km_sql("a", "b")} <= 100),
reachable(id, first_id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION SELECT other, first_id FROM reachable JOIN links USING (id) WHERE other > first_id),
events AS (SELECT id, min(first_id) AS event FROM reachable GROUP BY id)
SELECT min(obs_date) AS start_date, arg_min(station_id, id) AS first_station,
       max(obs_date) AS end_date, count(DISTINCT station_id) AS num_stations,
       count(*) AS num_station_days, sum(prcp) AS total_rain, max(prcp) AS peak_rain
FROM heavy JOIN events USING (id) GROUP BY event"""
