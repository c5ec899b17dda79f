-- National and Eurostat staged rows per country and month from 2014, and the chosen source.
WITH n AS (
    SELECT country_code, replace(period, 'M', '-') AS period
    FROM national_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
      AND CAST(left(replace(period, 'M', '-'), 4) AS BIGINT) >= 2014
), e AS (
    SELECT country_code, period FROM eurostat_retail
    WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND index_value IS NOT NULL
      AND CAST(left(period, 4) AS BIGINT) >= 2014
), k AS (
    SELECT country_code, period FROM n UNION SELECT country_code, period FROM e
)
SELECT k.country_code, k.period,
       (SELECT count(*) FROM n WHERE n.country_code = k.country_code AND n.period = k.period) AS national_rows,
       (SELECT count(*) FROM e WHERE e.country_code = k.country_code AND e.period = k.period) AS eurostat_rows,
       CASE WHEN (SELECT count(*) FROM n WHERE n.country_code = k.country_code AND n.period = k.period) > 0
            THEN 'national' ELSE 'eurostat' END AS chosen
FROM k
