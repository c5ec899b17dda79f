-- Finnish retail: per fetch run, table T from the first usable list, codes from meta:T
-- (G47 if offered, else the first industry; first variable and information), cells of every usable data:T.
WITH lists AS (
    SELECT batch_id, payload_id, json_extract_string(body, '$[0].id') AS t FROM stat_payloads
    WHERE provider = 'statfin' AND dataset = 'vkm' AND request = 'list' AND status = 200
      AND coalesce(json_valid(body), false) AND json_type(CAST(body AS JSON)) = 'ARRAY'
      AND json_array_length(CAST(body AS JSON)) > 0
), run_table AS (
    SELECT batch_id, arg_min(t, payload_id) AS t FROM lists GROUP BY batch_id
), metas AS (
    SELECT s.batch_id, s.payload_id, CAST(s.body AS JSON) AS meta FROM stat_payloads s
    JOIN run_table r ON r.batch_id = s.batch_id AND s.request = 'meta:' || r.t
    WHERE s.provider = 'statfin' AND s.dataset = 'vkm' AND s.status = 200
      AND coalesce(json_valid(s.body), false) AND json_type(CAST(s.body AS JSON), '$.variables') = 'ARRAY'
), vars AS (
    SELECT batch_id, payload_id, json_extract_string(v, '$.code') AS code,
           CAST(json_extract(v, '$.values') AS VARCHAR[]) AS vals
    FROM metas, unnest(CAST(json_extract(meta, '$.variables') AS JSON[])) AS t(v)
), chosen_per_meta AS (
    SELECT batch_id, payload_id,
           max(CASE WHEN code = 'Toimiala' THEN CASE WHEN list_contains(vals, 'G47') THEN 'G47' ELSE vals[1] END END) AS industry,
           max(CASE WHEN code = 'Muuttuja' THEN vals[1] END) AS variable,
           max(CASE WHEN code = 'Tiedot' THEN vals[1] END) AS info
    FROM vars GROUP BY batch_id, payload_id
), chosen AS (
    SELECT c.batch_id, r.t, arg_min(c.industry, c.payload_id) AS industry,
           arg_min(c.variable, c.payload_id) AS variable, arg_min(c.info, c.payload_id) AS info
    FROM chosen_per_meta c JOIN run_table r USING (batch_id) GROUP BY c.batch_id, r.t
), p AS (
    SELECT s.payload_id, s.batch_id, CAST(s.body AS JSON) AS root FROM stat_payloads s
    JOIN chosen c ON c.batch_id = s.batch_id AND s.request = 'data:' || c.t
    WHERE s.provider = 'statfin' AND s.dataset = 'vkm' AND s.status = 200 AND coalesce(json_valid(s.body), false)
), ok AS (
    SELECT payload_id, batch_id, root, CAST(json_extract(root, '$.id') AS VARCHAR[]) AS ids,
           CAST(json_extract(root, '$.size') AS BIGINT[]) AS sizes
    FROM p
    WHERE json_type(root, '$.id') = 'ARRAY' AND json_type(root, '$.size') = 'ARRAY'
      AND json_type(root, '$.dimension') = 'OBJECT' AND json_type(root, '$.value') IN ('OBJECT', 'ARRAY')
), cells AS (
    SELECT payload_id, batch_id, ids, sizes, i AS addr,
           TRY_CAST(json_extract_string(root, '$.value[' || i || ']') AS DOUBLE) AS v
    FROM ok, range(0, CAST(json_array_length(root, '$.value') AS BIGINT)) AS g(i)
    WHERE json_type(root, '$.value') = 'ARRAY'
    UNION ALL
    SELECT payload_id, batch_id, ids, sizes, CAST(k AS BIGINT) AS addr,
           TRY_CAST(json_extract_string(root, '$.value."' || k || '"') AS DOUBLE) AS v
    FROM ok, unnest(json_keys(root, '$.value')) AS t(k)
    WHERE json_type(root, '$.value') = 'OBJECT'
), inside AS (
    SELECT * FROM cells WHERE v IS NOT NULL AND addr >= 0 AND addr < list_aggregate(sizes, 'product')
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
           max(CASE WHEN c.dim = 'Kuukausi' THEN k.code END) AS month_code,
           max(CASE WHEN c.dim = 'Toimiala' THEN k.code END) AS industry,
           max(CASE WHEN c.dim = 'Muuttuja' THEN k.code END) AS variable,
           max(CASE WHEN c.dim = 'Tiedot' THEN k.code END) AS info
    FROM coords c JOIN codes k ON k.payload_id = c.payload_id AND k.dim = c.dim AND k.pos = c.pos
    GROUP BY c.payload_id, c.batch_id, c.addr, c.v
)
SELECT d.payload_id, d.batch_id, 'FI' AS country_code, d.month_code AS period, d.v AS index_value,
       'StatFin' AS source, (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM decoded d JOIN chosen c ON c.batch_id = d.batch_id
WHERE d.industry = c.industry AND d.variable = c.variable AND d.info = c.info
