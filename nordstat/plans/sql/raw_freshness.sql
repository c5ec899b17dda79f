-- Rows and latest load time per raw table and country code.
SELECT 'eurostat_retail' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM eurostat_retail GROUP BY country_code
UNION ALL
SELECT 'national_retail' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM national_retail GROUP BY country_code
UNION ALL
SELECT 'consumer_confidence' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM consumer_confidence GROUP BY country_code
UNION ALL
SELECT 'buying_online' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM buying_online GROUP BY country_code
UNION ALL
SELECT 'weather_daily' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM weather_daily GROUP BY country_code
UNION ALL
SELECT 'search_weekly' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM search_weekly GROUP BY country_code
UNION ALL
SELECT 'search_regional' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM search_regional GROUP BY country_code
UNION ALL
SELECT 'top_terms' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM top_terms GROUP BY country_code
UNION ALL
SELECT 'nicotine_survey' AS table_name, country_code, count(*) AS rows, max(ingested_at) AS latest_ingested_at
FROM nicotine_survey GROUP BY country_code
