-- Swedish retail volume cubes: cells whose every non-time dimension is at category index 0.
WITH p AS (
    SELECT payload_id, batch_id, CAST(body AS JSON) AS root FROM stat_payloads
    WHERE provider = 'eurostat' AND dataset = 'sts_trtu_m' AND status = 200
      AND coalesce(json_valid(body), false)
), ok AS (
    SELECT payload_id, batch_id, root, CAST(json_extract(root, '$.id') AS VARCHAR[]) AS ids,
           CAST(json_extract(root, '$.size') AS BIGINT[]) AS sizes
    FROM p
    WHERE json_type(root, '$.id') = 'ARRAY' AND json_type(root, '$.size') = 'ARRAY'
      AND json_type(root, '$.dimension') = 'OBJECT' AND json_type(root, '$.value') IN ('OBJECT', 'ARRAY')
), cells AS (
    SELECT payload_id, batch_id, ids, sizes, CAST(k AS BIGINT) AS addr,
           TRY_CAST(json_extract_string(root, '$.value."' || k || '"') AS DOUBLE) AS v
    FROM ok, unnest(json_keys(root, '$.value')) AS t(k)
    WHERE json_type(root, '$.value') = 'OBJECT'
    UNION ALL
    SELECT payload_id, batch_id, ids, sizes, i AS addr,
           TRY_CAST(json_extract_string(root, '$.value[' || i || ']') AS DOUBLE) AS v
    FROM ok, range(0, CAST(json_array_length(root, '$.value') AS BIGINT)) AS g(i)
    WHERE json_type(root, '$.value') = 'ARRAY'
), inside AS (
    SELECT * FROM cells
    WHERE v IS NOT NULL AND addr >= 0 AND addr < list_aggregate(sizes, 'product')
), coords AS (
    SELECT payload_id, batch_id, addr, v, ids[j] AS dim,
           (addr // CAST(coalesce(list_aggregate(sizes[j + 1:], 'product'), 1) AS BIGINT)) % sizes[j] AS pos
    FROM inside, range(1, CAST(len(ids) + 1 AS BIGINT)) AS g(j)
), first_members AS (
    SELECT payload_id, batch_id, addr, v,
           max(CASE WHEN dim = 'time' THEN pos END) AS time_pos
    FROM coords
    GROUP BY payload_id, batch_id, addr, v
    HAVING bool_and(dim = 'time' OR pos = 0)
), codes AS (
    SELECT payload_id, k AS code,
           CAST(json_extract(root, '$.dimension.time.category.index."' || k || '"') AS BIGINT) AS pos
    FROM ok, unnest(json_keys(root, '$.dimension.time.category.index')) AS u(k)
)
SELECT f.payload_id, f.batch_id, 'SE' AS country_code, replace(c.code, 'M', '-') AS period,
       f.v AS index_value, 'SCB' AS source,
       (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM first_members f JOIN codes c ON c.payload_id = f.payload_id AND c.pos = f.time_pos
