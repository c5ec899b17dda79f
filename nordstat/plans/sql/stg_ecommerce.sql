-- E-commerce staging over the melted bulk extract.
WITH w AS (
    SELECT * FROM eurostat_wide
    WHERE dataset = 'isoc_ec_eseln2' AND geo IN ('SE', 'NO', 'DK', 'FI')
), long AS (
    UNPIVOT w ON COLUMNS('^(y[0-9]{4}|m[0-9]{4}_[0-9]{2})$') INTO NAME name VALUE v
), melted AS (
    SELECT geo AS country_code,
           CASE WHEN name LIKE 'y%' THEN substr(name, 2, 4)
                ELSE substr(name, 2, 4) || '-' || substr(name, 7, 2) END AS period,
           CAST(v AS DOUBLE) AS pct_value
    FROM long WHERE v IS NOT NULL AND NOT isnan(v)
)
SELECT country_code, period, pct_value AS ecommerce_pct, CAST(left(period, 4) AS BIGINT) AS year,
       (SELECT max(extracted_at) FROM eurostat_wide) AS ingested_at
FROM melted
