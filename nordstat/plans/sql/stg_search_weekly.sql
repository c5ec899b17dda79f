-- Weekly search interest with calendar parts and the Sunday-based (%U) week number.
SELECT country_code, CAST(date AS DATE) AS week_start,
       CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
       CAST(month(CAST(date AS DATE)) AS BIGINT) AS month,
       CAST(strftime(CAST(date AS DATE), '%U') AS BIGINT) AS week_of_year,
       keyword, search_interest, ingested_at
FROM search_weekly
WHERE search_interest IS NOT NULL
