-- Monthly weather per country from 2014 over every daily row (the weather side of the weather mart).
WITH w AS (
    SELECT country_code,
           CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
           CAST(month(CAST(date AS DATE)) AS BIGINT) AS month,
           CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS t,
           CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS p,
           CASE WHEN isnan(snowfall_sum) THEN NULL ELSE snowfall_sum END AS s,
           CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS wmax
    FROM weather_daily
    WHERE date IS NOT NULL
)
SELECT country_code, year, month, avg(t) AS avg_temp_c, sum(p) AS total_precipitation_mm,
       sum(s) AS total_snowfall_cm, avg(wmax) AS avg_wind_speed
FROM w WHERE year >= 2014
GROUP BY country_code, year, month
