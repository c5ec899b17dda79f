-- Yearly mean online-buying share beside each month's confidence from 2014.
WITH e AS (
    SELECT country_code, CAST(period AS BIGINT) AS year, avg(pct_value) AS ecommerce_pct
    FROM buying_online
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
    GROUP BY 1, 2
), c AS (
    SELECT country_code, period, pct_value AS confidence_value,
           CAST(left(period, 4) AS BIGINT) AS year, CAST(right(period, 2) AS BIGINT) AS month
    FROM consumer_confidence
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
)
SELECT e.country_code,
       CASE e.country_code WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway'
                           WHEN 'DK' THEN 'Denmark' WHEN 'FI' THEN 'Finland' END AS country_name,
       e.year, c.month, c.period, c.confidence_value, e.ecommerce_pct
FROM e LEFT JOIN (SELECT * FROM c WHERE year >= 2014) c
  ON c.country_code = e.country_code AND c.year = e.year
ORDER BY e.country_code, e.year, c.month
