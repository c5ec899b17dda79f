-- Eurostat retail volume index: Nordic rows with a value, year and month sliced from the period.
SELECT country_code, period, nace_r2 AS industry_code, s_adj AS seasonal_adjustment,
       unit AS unit_measure, index_value AS retail_index,
       CAST(left(period, 4) AS BIGINT) AS year, CAST(right(period, 2) AS BIGINT) AS month,
       ingested_at
FROM eurostat_retail
WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
