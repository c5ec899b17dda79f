-- Danish retail volume: the i-th Tid code (by category index) paired with the i-th value, NULLs dropped.
WITH p AS (
    SELECT payload_id, batch_id,
           CASE WHEN json_type(body, '$.dataset') = 'OBJECT' THEN json_extract(body, '$.dataset')
                ELSE CAST(body AS JSON) END AS root
    FROM stat_payloads
    WHERE provider = 'dst' AND dataset = 'DETA212A' AND status = 200 AND coalesce(json_valid(body), false)
), ok AS (
    SELECT * FROM p
    WHERE json_type(root, '$.dimension.Tid') = 'OBJECT' AND json_type(root, '$.value') = 'ARRAY'
), codes AS (
    SELECT payload_id, k AS code,
           CAST(json_extract(root, '$.dimension.Tid.category.index."' || k || '"') AS BIGINT) AS pos
    FROM ok, unnest(json_keys(root, '$.dimension.Tid.category.index')) AS t(k)
), vals AS (
    SELECT payload_id, batch_id, i AS pos,
           TRY_CAST(json_extract_string(root, '$.value[' || i || ']') AS DOUBLE) AS v
    FROM ok, range(0, CAST(json_array_length(root, '$.value') AS BIGINT)) AS g(i)
)
SELECT v.payload_id, v.batch_id, 'DK' AS country_code, c.code AS period, v.v AS index_value,
       'DST' AS source, (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM vals v JOIN codes c ON c.payload_id = v.payload_id AND c.pos = v.pos
WHERE v.v IS NOT NULL
