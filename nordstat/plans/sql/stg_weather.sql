-- Daily weather with typed date, renamed measures (NaN as NULL), year and month.
SELECT CAST(date AS DATE) AS date, city, country_code,
       CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS temp_mean,
       CASE WHEN isnan(temperature_2m_max) THEN NULL ELSE temperature_2m_max END AS temp_max,
       CASE WHEN isnan(temperature_2m_min) THEN NULL ELSE temperature_2m_min END AS temp_min,
       CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS precipitation_mm,
       CASE WHEN isnan(snowfall_sum) THEN NULL ELSE snowfall_sum END AS snowfall_cm,
       CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS wind_speed_max,
       weathercode,
       CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
       CAST(month(CAST(date AS DATE)) AS BIGINT) AS month,
       ingested_at
FROM weather_daily
WHERE date IS NOT NULL
