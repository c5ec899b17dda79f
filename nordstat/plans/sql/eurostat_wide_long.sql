-- Every bulk extract row melted to one row per non-missing period value.
WITH long AS (
    UNPIVOT eurostat_wide ON COLUMNS('^(y[0-9]{4}|m[0-9]{4}_[0-9]{2})$') INTO NAME name VALUE v
)
SELECT dataset, freq, indic_bt, indic, indic_is, size_emp, nace_r2, s_adj, unit,
       geo AS country_code, extracted_at,
       CASE WHEN name LIKE 'y%' THEN substr(name, 2, 4)
            ELSE substr(name, 2, 4) || '-' || substr(name, 7, 2) END AS period,
       CAST(v AS DOUBLE) AS value
FROM long
WHERE v IS NOT NULL AND NOT isnan(v)
