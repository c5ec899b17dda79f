-- Runs of days without usable data per station: such days keep the same distance to their rank.
WITH last AS (SELECT CAST(max(ingested_at) AT TIME ZONE 'UTC' + INTERVAL 1 HOUR AS DATE) AS d FROM weather_daily),
calendar AS (SELECT CAST(unnest(generate_series(DATE '2014-01-01', (SELECT d FROM last), INTERVAL 1 DAY)) AS DATE) AS d),
missing AS (
  SELECT s.city, s.country_code, c.d FROM (SELECT DISTINCT city, country_code FROM weather_daily) s, calendar c
  EXCEPT
  SELECT city, country_code, CAST(date AS DATE) FROM weather_daily
  WHERE weathercode IS NOT NULL
     OR (temperature_2m_mean IS NOT NULL AND NOT isnan(temperature_2m_mean))
     OR (temperature_2m_max IS NOT NULL AND NOT isnan(temperature_2m_max))
     OR (temperature_2m_min IS NOT NULL AND NOT isnan(temperature_2m_min))
     OR (precipitation_sum IS NOT NULL AND NOT isnan(precipitation_sum))
     OR (snowfall_sum IS NOT NULL AND NOT isnan(snowfall_sum))
     OR (wind_speed_10m_max IS NOT NULL AND NOT isnan(wind_speed_10m_max))),
ranked AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY city, country_code ORDER BY d) AS INTEGER) AS run FROM missing)
SELECT city, country_code, min(d) AS start_date, max(d) AS end_date, count(*) AS days
FROM ranked GROUP BY city, country_code, run
