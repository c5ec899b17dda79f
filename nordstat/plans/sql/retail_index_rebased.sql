-- Every series on 2021 = 100; national rows win where they have the country and period.
WITH n AS (
  SELECT country_code, replace(period, 'M', '-') AS period, index_value AS v, source,
         avg(index_value) FILTER (period[1:4] = '2021') OVER (PARTITION BY country_code, source) AS base
  FROM national_retail WHERE index_value IS NOT NULL AND country_code IN ('SE', 'NO', 'DK', 'FI')),
e AS (
  SELECT country_code, period, index_value AS v, 'Eurostat' AS source,
         avg(index_value) FILTER (period[1:4] = '2021') OVER (PARTITION BY country_code, indic_bt, nace_r2, s_adj, unit) AS base
  FROM eurostat_retail WHERE index_value IS NOT NULL AND country_code IN ('SE', 'NO', 'DK', 'FI')),
chosen AS (
  SELECT * FROM n WHERE base <> 0 AND period >= '2014'
  UNION ALL
  SELECT * FROM e WHERE base <> 0 AND period >= '2014'
    AND NOT EXISTS (SELECT 1 FROM n WHERE n.base <> 0 AND n.country_code = e.country_code AND n.period = e.period))
SELECT country_code, period, CAST(period[1:4] AS BIGINT) AS year, CAST(right(period, 2) AS BIGINT) AS month,
       v AS retail_index, 100 * v / base AS rebased_index, source AS data_source
FROM chosen
