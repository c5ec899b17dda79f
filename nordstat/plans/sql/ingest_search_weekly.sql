-- Weekly search frames melted to (week, keyword) rows; isPartial dropped, zeros and NULLs kept.
WITH p AS (
    SELECT payload_id, batch_id, request, body FROM stat_payloads
    WHERE provider = 'trends' AND dataset = 'interest_over_time' AND status = 200
      AND coalesce(json_valid(body), false)
), f AS (
    SELECT *, CAST(json_extract(body, '$.columns') AS VARCHAR[]) AS cols,
           CAST(json_extract(body, '$.data') AS JSON[]) AS data_rows
    FROM p
    WHERE json_type(json_extract(body, '$.columns')) = 'ARRAY'
      AND json_type(json_extract(body, '$.data')) = 'ARRAY'
      AND json_extract_string(body, '$.columns[0]') = 'date'
), r AS (
    SELECT payload_id, batch_id, request, cols, d FROM f, unnest(data_rows) AS t(d)
)
SELECT payload_id, batch_id,
       CAST(TRY_CAST(json_extract_string(d, '$[0]') AS DATE) AS TIMESTAMP) AS date,
       cols[j + 1] AS keyword,
       TRY_CAST(json_extract_string(d, '$[' || j || ']') AS BIGINT) AS search_interest,
       nullif(regexp_extract(request, '(^|&)geo=([^&]*)', 2), '') AS country_code,
       (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM r, range(1, len(cols)) AS g(j)
WHERE cols[j + 1] != 'isPartial'
