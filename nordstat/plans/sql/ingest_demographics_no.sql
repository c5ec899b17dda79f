-- Norwegian survey cubes (07692): non-NULL cells by sex, age band and year; value array long enough.
WITH p AS (
    SELECT payload_id, batch_id, CAST(body AS JSON) AS root FROM stat_payloads
    WHERE provider = 'ssb' AND dataset = '07692' AND status = 200 AND coalesce(json_valid(body), false)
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
), codes AS (
    SELECT payload_id, d AS dim, k AS code,
           CAST(json_extract(root, '$.dimension."' || d || '".category.index."' || k || '"') AS BIGINT) AS pos
    FROM ok, unnest(ids) AS t(d), unnest(json_keys(root, '$.dimension."' || d || '".category.index')) AS u(k)
), decoded AS (
    SELECT c.payload_id, c.batch_id, c.addr, c.v,
           max(CASE WHEN c.dim = 'Kjonn' THEN k.code END) AS "kjonn",
           max(CASE WHEN c.dim = 'Alder' THEN k.code END) AS "alder",
           max(CASE WHEN c.dim = 'ContentsCode' THEN k.code END) AS "contents",
           max(CASE WHEN c.dim = 'Tid' THEN k.code END) AS "tid"
    FROM coords c JOIN codes k ON k.payload_id = c.payload_id AND k.dim = c.dim AND k.pos = c.pos
    GROUP BY c.payload_id, c.batch_id, c.addr, c.v
)
SELECT d.payload_id, d.batch_id, 'NO' AS country_code, TRY_CAST(d.tid AS BIGINT) AS year, d.alder AS age_group,
       CASE WHEN d.kjonn = '1' THEN 'male' ELSE 'female' END AS gender, 'snus' AS product,
       d.v AS pct_users, 'SSB' AS source, (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM decoded d JOIN ok o ON o.payload_id = d.payload_id
WHERE list_has_all(o.ids, ['Kjonn', 'Alder', 'ContentsCode', 'Tid'])
  AND json_type(o.root, '$.value') = 'ARRAY'
  AND json_array_length(o.root, '$.value') >= list_aggregate(o.sizes, 'product')
