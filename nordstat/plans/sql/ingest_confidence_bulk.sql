-- Bulk survey extract melted to Nordic consumer confidence, every seasonal adjustment kept.
WITH w AS (
    SELECT * FROM eurostat_wide
    WHERE dataset = 'ei_bsco_m' AND geo IN ('SE', 'NO', 'DK', 'FI') AND indic = 'BS-CSMCI'
), long AS (
    UNPIVOT w ON COLUMNS('^(y[0-9]{4}|m[0-9]{4}_[0-9]{2})$') INTO NAME name VALUE v
)
SELECT freq, indic, s_adj, unit, geo AS country_code,
       CASE WHEN name LIKE 'y%' THEN substr(name, 2, 4)
            ELSE substr(name, 2, 4) || '-' || substr(name, 7, 2) END AS period,
       CAST(v AS DOUBLE) AS confidence_value, extracted_at,
       (SELECT max(extracted_at) FROM eurostat_wide) AS ingested_at
FROM long
WHERE v IS NOT NULL AND NOT isnan(v)
