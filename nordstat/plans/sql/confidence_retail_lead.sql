-- Correlation of monthly mean confidence with the monthly mean best-available retail index
-- 0..6 months later, per country and lead.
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
), r AS (
    SELECT country_code, year * 12 + month - 1 AS t, avg(retail_index) AS y
    FROM best WHERE retail_index IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT country_code,
           CAST(left(period, 4) AS BIGINT) * 12 + CAST(right(period, 2) AS BIGINT) - 1 AS t,
           avg(pct_value) AS x
    FROM consumer_confidence
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND pct_value IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT c.country_code, l.lead AS lead_months, c.x, r.y
    FROM c, range(0, 7) AS l(lead), r
    WHERE r.country_code = c.country_code AND r.t = c.t + l.lead
)
SELECT country_code, CAST(lead_months AS BIGINT) AS lead_months, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS pearson_r
FROM pairs
GROUP BY country_code, lead_months
