-- Per country and month from 2014: stations reporting, their fewest and most days, and partial stations.
WITH s AS (
    SELECT country_code, city, CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
           CAST(month(CAST(date AS DATE)) AS BIGINT) AS month, count(DISTINCT CAST(date AS DATE)) AS days
    FROM weather_daily
    WHERE date IS NOT NULL AND year(CAST(date AS DATE)) >= 2014
    GROUP BY 1, 2, 3, 4
), c AS (
    SELECT *, CAST(day(last_day(make_date(CAST(year AS INT), CAST(month AS INT), 1))) AS BIGINT) AS calendar_days
    FROM s
)
SELECT country_code, year, month, calendar_days, count(*) AS stations, min(days) AS min_station_days,
       max(days) AS max_station_days,
       CAST(sum(CASE WHEN days < calendar_days THEN 1 ELSE 0 END) AS BIGINT) AS partial_stations,
       sum(CASE WHEN days < calendar_days THEN 1 ELSE 0 END) > 0 AS is_partial
FROM c GROUP BY country_code, year, month, calendar_days
