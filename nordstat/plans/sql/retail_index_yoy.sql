-- Year-over-year change of the monthly mean best-available retail index.
WITH n AS (
    SELECT country_code, replace(period, 'M', '-') AS period,
           CAST(left(replace(period, 'M', '-'), 4) AS BIGINT) AS year,
           CAST(right(replace(period, 'M', '-'), 2) AS BIGINT) AS month, index_value AS retail_index
    FROM national_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
      AND CAST(left(replace(period, 'M', '-'), 4) AS BIGINT) >= 2014
), e AS (
    SELECT country_code, period, CAST(left(period, 4) AS BIGINT) AS year,
           CAST(right(period, 2) AS BIGINT) AS month, index_value AS retail_index
    FROM eurostat_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
), best AS (
    SELECT * FROM (
        SELECT * FROM n
        UNION ALL
        SELECT * FROM e WHERE NOT EXISTS
            (SELECT 1 FROM n WHERE n.country_code = e.country_code AND n.period = e.period)
    ) WHERE year >= 2014
), m AS (
    SELECT country_code, year, month, avg(retail_index) AS retail_index FROM best GROUP BY 1, 2, 3
)
SELECT a.country_code, a.year, a.month, a.retail_index, b.retail_index AS prev_index,
       CASE WHEN b.retail_index IS NULL OR b.retail_index = 0 THEN NULL
            ELSE 100.0 * (a.retail_index / b.retail_index - 1.0) END AS yoy_pct
FROM m a LEFT JOIN m b
  ON b.country_code = a.country_code AND b.month = a.month AND b.year = a.year - 1
