-- Bulk retail extract melted to the Nordic volume-index series, stamped with the newest extract time.
WITH w AS (
    SELECT * FROM eurostat_wide
    WHERE dataset = 'sts_trtu_m' AND geo IN ('SE', 'NO', 'DK', 'FI') AND nace_r2 = 'G47'
      AND indic_bt = 'VOL_SLS' AND s_adj = 'NSA' AND unit = 'I15'
), long AS (
    UNPIVOT w ON COLUMNS('^(y[0-9]{4}|m[0-9]{4}_[0-9]{2})$') INTO NAME name VALUE v
)
SELECT freq, indic_bt, nace_r2, s_adj, unit, geo AS country_code,
       CASE WHEN name LIKE 'y%' THEN substr(name, 2, 4)
            ELSE substr(name, 2, 4) || '-' || substr(name, 7, 2) END AS period,
       CAST(v AS DOUBLE) AS index_value, extracted_at,
       (SELECT max(extracted_at) FROM eurostat_wide) AS ingested_at
FROM long
WHERE v IS NOT NULL AND NOT isnan(v)
