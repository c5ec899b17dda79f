-- Regional search frames: one row per data row; keyword from the second column name.
WITH p AS (
    SELECT payload_id, batch_id, request, body FROM stat_payloads
    WHERE provider = 'trends' AND dataset = 'interest_by_region' AND status = 200
      AND coalesce(json_valid(body), false)
), f AS (
    SELECT *, json_extract(body, '$.columns') AS cols, json_extract(body, '$.data') AS rows_json FROM p
    WHERE json_type(json_extract(body, '$.columns')) = 'ARRAY'
      AND json_array_length(json_extract(body, '$.columns')) = 2
      AND json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT payload_id, batch_id, json_extract_string(r, '$[0]') AS region,
       TRY_CAST(json_extract_string(r, '$[1]') AS BIGINT) AS search_interest,
       nullif(regexp_extract(request, '(^|&)geo=([^&]*)', 2), '') AS country_code,
       json_extract_string(cols, '$[1]') AS keyword,
       (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM f, unnest(CAST(rows_json AS JSON[])) AS t(r)
