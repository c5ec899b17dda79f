-- Yearly share of individuals buying online, Nordic rows with a value.
SELECT country_code, CAST(period AS BIGINT) AS year, CAST(pct_value AS DOUBLE) AS ecommerce_pct,
       ingested_at
FROM buying_online
WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
