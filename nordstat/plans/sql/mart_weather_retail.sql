-- Monthly weather per country from 2014 with that month's best retail index.
WITH national AS (
    SELECT country_code, replace(period, 'M', '-') AS period,
           CAST(left(replace(period, 'M', '-'), 4) AS BIGINT) AS year,
           CAST(right(replace(period, 'M', '-'), 2) AS BIGINT) AS month,
           index_value AS retail_index
    FROM national_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
), n AS (
    SELECT * FROM national WHERE year >= 2014
), e AS (
    SELECT country_code, period, CAST(left(period, 4) AS BIGINT) AS year,
           CAST(right(period, 2) AS BIGINT) AS month, index_value AS retail_index
    FROM eurostat_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
), retail AS (
    SELECT * FROM (
        SELECT * FROM n
        UNION ALL
        SELECT * FROM e
        WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.country_code = e.country_code AND n.period = e.period)
    ) WHERE year >= 2014
), w AS (
    SELECT country_code,
           CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
           CAST(month(CAST(date AS DATE)) AS BIGINT) AS month,
           CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS t,
           CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS p,
           CASE WHEN isnan(snowfall_sum) THEN NULL ELSE snowfall_sum END AS s,
           CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS wmax
    FROM weather_daily
    WHERE date IS NOT NULL
), monthly AS (
    SELECT country_code, year, month, avg(t) AS avg_temp_c, sum(p) AS total_precipitation_mm,
           sum(s) AS total_snowfall_cm, avg(wmax) AS avg_wind_speed
    FROM w WHERE year >= 2014
    GROUP BY country_code, year, month
)
SELECT m.country_code,
       CASE m.country_code WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway'
                           WHEN 'DK' THEN 'Denmark' WHEN 'FI' THEN 'Finland' END AS country_name,
       m.year, m.month, m.avg_temp_c, m.total_precipitation_mm, m.total_snowfall_cm,
       m.avg_wind_speed, r.retail_index
FROM monthly m
LEFT JOIN retail r ON r.country_code = m.country_code AND r.year = m.year AND r.month = m.month
ORDER BY m.country_code, m.year, m.month
