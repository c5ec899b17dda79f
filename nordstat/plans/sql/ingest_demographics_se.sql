-- Swedish survey cubes: non-NULL cells at estimate 01 with mapped codes; an unknown product, age or
-- sex code on any non-NULL cell rejects the whole payload; value array exactly as long as the cube.
WITH p AS (
    SELECT payload_id, batch_id, CAST(body AS JSON) AS root FROM stat_payloads
    WHERE provider = 'fhm' AND status = 200 AND coalesce(json_valid(body), false)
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
           max(CASE WHEN c.dim = 'Användning av tobaks- och nikotinprodukter' THEN k.code END) AS "product",
           max(CASE WHEN c.dim = 'Andel och konfidensintervall' THEN k.code END) AS "estimate",
           max(CASE WHEN c.dim = 'Ålder' THEN k.code END) AS "age",
           max(CASE WHEN c.dim = 'Kön' THEN k.code END) AS "sex",
           max(CASE WHEN c.dim = 'År' THEN k.code END) AS "year"
    FROM coords c JOIN codes k ON k.payload_id = c.payload_id AND k.dim = c.dim AND k.pos = c.pos
    GROUP BY c.payload_id, c.batch_id, c.addr, c.v
), valid AS (
    SELECT o.payload_id FROM ok o
    WHERE list_has_all(o.ids, ['Användning av tobaks- och nikotinprodukter', 'Andel och konfidensintervall', 'Ålder', 'Kön', 'År'])
      AND json_type(o.root, '$.value') = 'ARRAY'
      AND json_array_length(o.root, '$.value') = list_aggregate(o.sizes, 'product')
      AND NOT EXISTS (SELECT 1 FROM decoded d WHERE d.payload_id = o.payload_id
                      AND (d.product NOT IN ('09', '22') OR d.age NOT IN ('31', '32', '33', '34')
                           OR d.sex NOT IN ('01', '02')))
)
SELECT d.payload_id, d.batch_id, 'SE' AS country_code, TRY_CAST(d.year AS BIGINT) AS year,
       CASE d.age WHEN '31' THEN '16-29' WHEN '32' THEN '30-44' WHEN '33' THEN '45-64' WHEN '34' THEN '65-84' END AS age_group,
       CASE d.sex WHEN '01' THEN 'female' WHEN '02' THEN 'male' END AS gender,
       CASE d.product WHEN '09' THEN 'snus' WHEN '22' THEN 'nicotine_pouch' END AS product,
       d.v AS pct_users, 'FHM' AS source, (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM decoded d JOIN valid USING (payload_id)
WHERE d.estimate = '01'
