-- Online buying cubes of both datasets; a fetch run yields rows only if all its payloads are usable.
WITH p AS (
    SELECT payload_id, batch_id, dataset, CAST(body AS JSON) AS root FROM stat_payloads
    WHERE provider = 'eurostat' AND dataset IN ('isoc_ec_ibuy', 'isoc_ec_ib20') AND status = 200 AND coalesce(json_valid(body), false)
), ok AS (
    SELECT payload_id, batch_id, dataset, root, CAST(json_extract(root, '$.id') AS VARCHAR[]) AS ids,
           CAST(json_extract(root, '$.size') AS BIGINT[]) AS sizes
    FROM p
    WHERE json_type(root, '$.id') = 'ARRAY' AND json_type(root, '$.size') = 'ARRAY'
      AND json_type(root, '$.dimension') = 'OBJECT' AND json_type(root, '$.value') IN ('OBJECT', 'ARRAY')
), cells AS (
    SELECT payload_id, batch_id, dataset, ids, sizes, CAST(k AS BIGINT) AS addr,
           TRY_CAST(json_extract_string(root, '$.value."' || k || '"') AS DOUBLE) AS v
    FROM ok, unnest(json_keys(root, '$.value')) AS t(k)
    WHERE json_type(root, '$.value') = 'OBJECT'
    UNION ALL
    SELECT payload_id, batch_id, dataset, ids, sizes, i AS addr,
           TRY_CAST(json_extract_string(root, '$.value[' || i || ']') AS DOUBLE) AS v
    FROM ok, range(0, CAST(json_array_length(root, '$.value') AS BIGINT)) AS g(i)
    WHERE json_type(root, '$.value') = 'ARRAY'
), inside AS (
    SELECT * FROM cells
    WHERE v IS NOT NULL AND addr >= 0 AND addr < list_aggregate(sizes, 'product')
), coords AS (
    SELECT payload_id, batch_id, dataset, addr, v, ids[j] AS dim,
           (addr // CAST(coalesce(list_aggregate(sizes[j + 1:], 'product'), 1) AS BIGINT)) % sizes[j] AS pos
    FROM inside, range(1, CAST(len(ids) + 1 AS BIGINT)) AS g(j)
), codes AS (
    SELECT payload_id, d AS dim, k AS code,
           CAST(json_extract(root, '$.dimension."' || d || '".category.index."' || k || '"') AS BIGINT) AS pos
    FROM ok, unnest(ids) AS t(d), unnest(json_keys(root, '$.dimension."' || d || '".category.index')) AS u(k)
), decoded AS (
    SELECT c.payload_id, c.batch_id, c.dataset, c.addr, c.v,
           max(CASE WHEN c.dim = 'geo' THEN k.code END) AS "geo",
           max(CASE WHEN c.dim = 'indic_is' THEN k.code END) AS "indic_is",
           max(CASE WHEN c.dim = 'ind_type' THEN k.code END) AS "ind_type",
           max(CASE WHEN c.dim = 'unit' THEN k.code END) AS "unit",
           max(CASE WHEN c.dim = 'time' THEN k.code END) AS "time"
    FROM coords c JOIN codes k ON k.payload_id = c.payload_id AND k.dim = c.dim AND k.pos = c.pos
    GROUP BY c.payload_id, c.batch_id, c.dataset, c.addr, c.v
), bad_runs AS (
    SELECT DISTINCT s.batch_id FROM stat_payloads s
    WHERE s.provider = 'eurostat' AND s.dataset IN ('isoc_ec_ibuy', 'isoc_ec_ib20')
      AND s.payload_id NOT IN (SELECT payload_id FROM ok)
)
SELECT payload_id, batch_id, dataset, geo AS country_code, TRY_CAST(time AS BIGINT) AS period,
       indic_is, ind_type, unit, v AS pct_value, (SELECT max(requested_at) FROM stat_payloads) AS ingested_at
FROM decoded
WHERE geo IN ('SE', 'NO', 'DK', 'FI') AND indic_is = 'I_BLT12' AND ind_type = 'IND_TOTAL' AND unit = 'PC_IND'
  AND batch_id NOT IN (SELECT batch_id FROM bad_runs)
