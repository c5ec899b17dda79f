-- Eurostat retail index from 2014 beside the same month's consumer confidence.
WITH r AS (
    SELECT country_code, period, CAST(left(period, 4) AS BIGINT) AS year,
           CAST(right(period, 2) AS BIGINT) AS month, index_value AS retail_index,
           nace_r2 AS industry_code
    FROM eurostat_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
), c AS (
    SELECT country_code, period, pct_value AS confidence_value
    FROM consumer_confidence
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
)
SELECT r.country_code, r.year, r.month, r.period, r.retail_index, r.industry_code,
       c.confidence_value,
       CASE r.country_code WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway'
                           WHEN 'DK' THEN 'Denmark' WHEN 'FI' THEN 'Finland' END AS country_name
FROM r LEFT JOIN c ON c.country_code = r.country_code AND c.period = r.period
WHERE r.year >= 2014
