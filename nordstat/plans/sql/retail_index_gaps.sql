-- Months inside each country's first..last month of the best-available retail index with no value,
-- with the length of the run of consecutive missing months each belongs to.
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
), present AS (
    SELECT DISTINCT country_code, year * 12 + month - 1 AS t FROM best WHERE retail_index IS NOT NULL
), span AS (
    SELECT country_code, min(t) AS lo, max(t) AS hi FROM present GROUP BY country_code
), cal AS (
    SELECT s.country_code, g.t FROM span s, generate_series(s.lo, s.hi) AS g(t)
), missing AS (
    SELECT c.country_code, c.t FROM cal c
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.country_code = c.country_code AND p.t = c.t)
), runs AS (
    SELECT country_code, t, t - row_number() OVER (PARTITION BY country_code ORDER BY t) AS run
    FROM missing
)
SELECT country_code, CAST(t // 12 AS BIGINT) AS year, CAST(t % 12 + 1 AS BIGINT) AS month,
       printf('%04d-%02d', t // 12, t % 12 + 1) AS period,
       count(*) OVER (PARTITION BY country_code, run) AS gap_months
FROM runs
