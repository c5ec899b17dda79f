-- National retail index with YYYYMmm periods normalised to YYYY-MM.
SELECT country_code, replace(period, 'M', '-') AS period, index_value AS retail_index,
       source AS data_source,
       CAST(left(replace(period, 'M', '-'), 4) AS BIGINT) AS year,
       CAST(right(replace(period, 'M', '-'), 2) AS BIGINT) AS month,
       ingested_at
FROM national_retail
WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
