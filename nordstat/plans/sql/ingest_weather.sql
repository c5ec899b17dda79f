-- Daily weather responses: one row per position of daily.time when every array in daily has its length.
WITH p AS (
    SELECT payload_id, city, country_code, json_extract(body, '$.daily') AS daily
    FROM weather_payloads
    WHERE status = 200 AND coalesce(json_valid(body), false)
), ok AS (
    SELECT * FROM p
    WHERE json_type(daily, '$.time') = 'ARRAY'
      AND NOT EXISTS (
          SELECT 1 FROM unnest(json_keys(daily)) AS k(name)
          WHERE json_type(daily, '$."' || name || '"') = 'ARRAY'
            AND json_array_length(daily, '$."' || name || '"') != json_array_length(daily, '$.time'))
)
SELECT payload_id,
       json_extract_string(daily, '$.time[' || i || ']') AS date,
       TRY_CAST(json_extract_string(daily, '$.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_2m_mean,
       TRY_CAST(json_extract_string(daily, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_2m_max,
       TRY_CAST(json_extract_string(daily, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_2m_min,
       TRY_CAST(json_extract_string(daily, '$.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_sum,
       TRY_CAST(json_extract_string(daily, '$.snowfall_sum[' || i || ']') AS DOUBLE) AS snowfall_sum,
       TRY_CAST(json_extract_string(daily, '$.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wind_speed_10m_max,
       CAST(TRY_CAST(json_extract_string(daily, '$.weathercode[' || i || ']') AS DOUBLE) AS BIGINT) AS weathercode,
       city, country_code,
       (SELECT max(requested_at) FROM weather_payloads) AS ingested_at
FROM ok, range(0, CAST(json_array_length(daily, '$.time') AS BIGINT)) AS g(i)
