-- Online purchase frequency: Nordic rows with a share, and the year of the period.
SELECT country_code, period, pct_value, CAST(left(period, 4) AS BIGINT) AS year, ingested_at
FROM eurostat_online_purchase_frequency
WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
