"""DuckDB reference queries for the rainfall jobs."""

from skyledger.plans.shared_sql import (
    STATION_DAYS,
    YEAR,
    country_rainfall_sql,
    enriched_stations_sql,
)

_YEARLY_RAINFALL = f"""(
    SELECT year, country_code, avg(element_value) AS avg_rain FROM {country_rainfall_sql()} GROUP BY ALL)"""

_TOTAL_RAINFALL = f"""(
    SELECT country_code, sum(element_value) AS total_rain FROM {country_rainfall_sql()} GROUP BY ALL)"""

_TRIMMED_RAINFALL = f"""(
    SELECT country_code, avg(avg_rain) AS mean_yearly_rain, count(*) AS num_years
    FROM {_YEARLY_RAINFALL} WHERE avg_rain > 0 AND avg_rain < 77 GROUP BY ALL)"""

_RAIN_DAYS = (
    f"(SELECT station_id, obs_date, prcp FROM {STATION_DAYS} WHERE prcp IS NOT NULL)"
)

RAINFALL_OBSERVATIONS = f"""
SELECT station_id, {YEAR} AS year, element_value, country_name, country_code, first_year
FROM daily LEFT JOIN {enriched_stations_sql()} USING (station_id) WHERE element = 'PRCP'"""

EXPORT_YEARLY_COUNTRY_RAINFALL = f"""
SELECT year, country_name, country_code, avg_rain,
       CASE WHEN avg_rain IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY avg_rain DESC NULLS LAST) AS INT) END AS rain_rank
FROM {_YEARLY_RAINFALL} LEFT JOIN countries USING (country_code)"""

EXPORT_TOTAL_COUNTRY_RAINFALL = f"""
SELECT country_name, country_code, total_rain
FROM {_TOTAL_RAINFALL} LEFT JOIN countries USING (country_code)"""

EXPORT_TRIMMED_COUNTRY_RAINFALL = f"""
SELECT country_code, country_name, mean_yearly_rain, num_years
FROM {_TRIMMED_RAINFALL} LEFT JOIN countries USING (country_code)"""

RAINFALL_MAP_TABLE = f"""
SELECT num, fips, region_name, total_rain, mean_yearly_rain
FROM (SELECT CAST(row_number() OVER (ORDER BY region_name) - 1 AS INT) AS num, * FROM map_regions)
JOIN {_TOTAL_RAINFALL} totals ON totals.country_code = fips
LEFT JOIN {_TRIMMED_RAINFALL} trimmed ON trimmed.country_code = fips"""

TOP_RAINFALL_REGIONS = f"""
SELECT metric,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, region_name) AS INT)
           AS place,
       fips, region_name, metric_value
FROM (UNPIVOT ({RAINFALL_MAP_TABLE}) ON total_rain, mean_yearly_rain
      INTO NAME metric VALUE metric_value)
QUALIFY place <= 10"""

_SUMMARY_AGGREGATES = """
    count(x) AS num_values, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value, q3 - q1 AS iqr, q3 + iqr AS upper_fence"""

RAINFALL_DISTRIBUTION_SUMMARY = f"""
SELECT 'yearly' AS population, {_SUMMARY_AGGREGATES} FROM (SELECT avg_rain AS x FROM {_YEARLY_RAINFALL})
UNION ALL SELECT 'trimmed', {_SUMMARY_AGGREGATES} FROM (SELECT mean_yearly_rain AS x FROM {_TRIMMED_RAINFALL})"""

RAINFALL_HISTOGRAMS = f"""
WITH staged AS (
    SELECT 'all' AS stage, 15 AS wanted, avg_rain AS x FROM {_YEARLY_RAINFALL} WHERE avg_rain IS NOT NULL
    UNION ALL SELECT 'trimmed', 20, avg_rain FROM {_YEARLY_RAINFALL} WHERE avg_rain > 0 AND avg_rain < 77),
spans AS (
    SELECT stage, min(x) AS lo, max(x) AS hi, avg(x) AS stage_mean,
           CASE WHEN min(x) = max(x) THEN 1 ELSE wanted END AS bins
    FROM staged GROUP BY stage, wanted),
edges AS (
    SELECT stage, CAST(i AS INT) AS bin, lo + (hi - lo) * (i - 1) / bins AS bin_lower,
           lo + (hi - lo) * i / bins AS bin_upper, i = bins AS is_last, stage_mean
    FROM (SELECT *, unnest(generate_series(1, bins)) AS i FROM spans))
SELECT e.stage, bin, bin_lower, bin_upper, count(x) AS num_values, stage_mean
FROM edges e
LEFT JOIN staged s ON s.stage = e.stage AND x >= bin_lower AND (x < bin_upper OR is_last)
GROUP BY ALL"""

RAINFALL_OUTLIER_YEARS = f"""
SELECT year, country_code, avg_rain, q3 + (q3 - q1) AS upper_fence,
       CASE WHEN avg_rain IS NULL THEN 'empty' WHEN avg_rain <= 0 THEN 'low' ELSE 'high' END
           AS reason
FROM (SELECT *, quantile_cont(avg_rain, 0.25) OVER () AS q1,
             quantile_cont(avg_rain, 0.75) OVER () AS q3
      FROM {_YEARLY_RAINFALL})
WHERE NOT coalesce(avg_rain > 0 AND avg_rain < upper_fence, false)"""

RAINFALL_OUTLIER_CAUSES = f"""
WITH readings AS (
    SELECT o.year, o.country_code, avg_rain, upper_fence, station_id, element_value, quality_flag
    FROM ({RAINFALL_OUTLIER_YEARS}) o JOIN {country_rainfall_sql()} r
      ON r.year IS NOT DISTINCT FROM o.year AND r.country_code IS NOT DISTINCT FROM o.country_code
    WHERE reason = 'high' AND element_value IS NOT NULL),
weighed AS (
    SELECT *, sum(element_value) OVER own - count(*) OVER own * upper_fence AS excess
    FROM readings WINDOW own AS (PARTITION BY year, country_code, station_id)),
blamed AS (
    SELECT *, first_value(station_id) OVER (
        PARTITION BY year, country_code ORDER BY excess DESC, station_id NULLS FIRST) AS worst
    FROM weighed)
SELECT year, country_code, avg_rain, upper_fence,
       avg(element_value) FILTER (quality_flag IS NULL) AS avg_unflagged, worst AS worst_station_id,
       avg(element_value) FILTER (station_id IS DISTINCT FROM worst) AS avg_without_worst,
       CASE WHEN coalesce(avg_unflagged < upper_fence, true) THEN 'flagged_readings'
            WHEN avg_without_worst IS NULL THEN 'only_station'
            WHEN avg_without_worst < upper_fence THEN 'one_station'
            ELSE 'widespread' END AS cause
FROM blamed GROUP BY year, country_code, avg_rain, upper_fence, worst"""

_Q1, _Q3 = (
    f"list_aggregate(xs, 'quantile_cont', {quantile})" for quantile in (0.25, 0.75)
)

REPEATED_RAINFALL_TRIMMING = f"""
WITH RECURSIVE passes(round_number, xs) AS (
    SELECT 1, list(avg_rain) FROM {_YEARLY_RAINFALL} WHERE avg_rain > 0 HAVING count(*) > 0
    UNION ALL
    SELECT round_number + 1, list_filter(xs, lambda x: x <= fence)
    FROM (SELECT *, {_Q3} + ({_Q3} - {_Q1}) AS fence FROM passes) WHERE list_max(xs) > fence)
SELECT round_number, len(xs) AS num_values, list_avg(xs) AS mean_value, q1, q3, upper_fence,
       len(list_filter(xs, lambda x: x > upper_fence)) AS num_removed
FROM (SELECT *, {_Q1} AS q1, {_Q3} AS q3, q3 + (q3 - q1) AS upper_fence FROM passes)"""

STATION_WEIGHTED_RAINFALL = f"""
SELECT substr(station_id, 1, 2) AS country_code, year, count(*) AS num_stations,
       CAST(sum(n) AS BIGINT) AS num_days, avg(total / n) AS station_avg_rain,
       median(total / n) AS station_median_rain, sum(total) / sum(n) AS day_avg_rain
FROM (SELECT station_id, CAST(year(obs_date) AS INT) AS year, count(*) AS n, sum(prcp) AS total
      FROM {_RAIN_DAYS} JOIN stations USING (station_id) GROUP BY ALL)
GROUP BY ALL"""

STATION_RAINFALL_FENCES = """
WITH wet AS (
    SELECT station_id, element_value AS x FROM daily
    WHERE element = 'PRCP' AND station_id IS NOT NULL AND element_value > 0),
fences AS (
    SELECT station_id, count(*) AS num_values, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q3 + (q3 - q1) AS upper_fence
    FROM wet GROUP BY station_id)
SELECT fences.*, count(*) FILTER (x < upper_fence) AS num_kept,
       avg(x) FILTER (x < upper_fence) AS trimmed_mean
FROM fences JOIN wet USING (station_id) GROUP BY ALL"""

LONGEST_DRY_SPELLS = f"""
WITH dry AS (
    SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INT)
                  AS run
    FROM {_RAIN_DAYS} WHERE prcp < 10),
spells AS (
    SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
           CAST(count(*) AS INT) AS num_days
    FROM dry GROUP BY station_id, run)
SELECT *, count(*) OVER (PARTITION BY station_id) AS num_spells FROM spells
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY num_days DESC, start_date) = 1"""

WETTEST_FIVE_DAYS = f"""
WITH periods AS (
    SELECT station_id, CAST(year(obs_date) AS INT) AS year, obs_date AS end_date,
           sum(prcp) OVER five AS total_rain
    FROM {_RAIN_DAYS}
    WINDOW five AS (PARTITION BY station_id ORDER BY obs_date
                    RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW)
    QUALIFY count(*) OVER five = 5)
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY station_id, year ORDER BY total_rain DESC, end_date) = 1"""

SNOW_SEASONS = f"""
SELECT station_id,
       CAST(year(if(latitude < 0, obs_date, obs_date + INTERVAL 6 MONTHS)) AS INT) AS winter,
       count(*) AS days_reported, count(*) FILTER (snow > 0) AS snowfall_days,
       count(*) FILTER (snwd > 0) AS cover_days, sum(snow) FILTER (snow >= 0) AS total_snowfall,
       max(snwd) FILTER (snwd >= 0) AS max_depth,
       min(obs_date) FILTER (greatest(snow, snwd) > 0) AS first_snow_date,
       max(obs_date) FILTER (greatest(snow, snwd) > 0) AS last_snow_date
FROM {STATION_DAYS} LEFT JOIN stations USING (station_id)
WHERE coalesce(snow, snwd) IS NOT NULL GROUP BY ALL HAVING snowfall_days + cover_days > 0"""
