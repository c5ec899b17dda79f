-- Monthly consumer confidence, Nordic rows with a value.
SELECT country_code, period, pct_value AS confidence_value,
       CAST(left(period, 4) AS BIGINT) AS year, CAST(right(period, 2) AS BIGINT) AS month,
       ingested_at
FROM consumer_confidence
WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
