-- Best available retail index: national rows win by key presence, Eurostat fills gaps.
WITH national AS (
    SELECT country_code, replace(period, 'M', '-') AS period,
           CAST(left(replace(period, 'M', '-'), 4) AS BIGINT) AS year,
           CAST(right(replace(period, 'M', '-'), 2) AS BIGINT) AS month,
           index_value AS retail_index, source AS data_source
    FROM national_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
), n AS (
    SELECT * FROM national WHERE year >= 2014
), e AS (
    SELECT country_code, period, CAST(left(period, 4) AS BIGINT) AS year,
           CAST(right(period, 2) AS BIGINT) AS month, index_value AS retail_index,
           'Eurostat' AS data_source
    FROM eurostat_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
), combined AS (
    SELECT * FROM n
    UNION ALL
    SELECT * FROM e
    WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.country_code = e.country_code AND n.period = e.period)
)
SELECT country_code,
       CASE country_code WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway'
                         WHEN 'DK' THEN 'Denmark' WHEN 'FI' THEN 'Finland' END AS country_name,
       period, year, month, retail_index, data_source
FROM combined
WHERE year >= 2014
ORDER BY country_code, period
