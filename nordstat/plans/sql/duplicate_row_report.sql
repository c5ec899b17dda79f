-- Row count, distinct rows and exact duplicates per raw table.
SELECT 'eurostat_retail' AS table_name, (SELECT count(*) FROM eurostat_retail) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM eurostat_retail)) AS distinct_rows,
       (SELECT count(*) FROM eurostat_retail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eurostat_retail)) AS duplicate_rows
UNION ALL
SELECT 'national_retail' AS table_name, (SELECT count(*) FROM national_retail) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM national_retail)) AS distinct_rows,
       (SELECT count(*) FROM national_retail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM national_retail)) AS duplicate_rows
UNION ALL
SELECT 'consumer_confidence' AS table_name, (SELECT count(*) FROM consumer_confidence) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM consumer_confidence)) AS distinct_rows,
       (SELECT count(*) FROM consumer_confidence) - (SELECT count(*) FROM (SELECT DISTINCT * FROM consumer_confidence)) AS duplicate_rows
UNION ALL
SELECT 'buying_online' AS table_name, (SELECT count(*) FROM buying_online) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM buying_online)) AS distinct_rows,
       (SELECT count(*) FROM buying_online) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buying_online)) AS duplicate_rows
UNION ALL
SELECT 'weather_daily' AS table_name, (SELECT count(*) FROM weather_daily) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_daily)) AS distinct_rows,
       (SELECT count(*) FROM weather_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_daily)) AS duplicate_rows
UNION ALL
SELECT 'search_weekly' AS table_name, (SELECT count(*) FROM search_weekly) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM search_weekly)) AS distinct_rows,
       (SELECT count(*) FROM search_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_weekly)) AS duplicate_rows
UNION ALL
SELECT 'search_regional' AS table_name, (SELECT count(*) FROM search_regional) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM search_regional)) AS distinct_rows,
       (SELECT count(*) FROM search_regional) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_regional)) AS duplicate_rows
UNION ALL
SELECT 'top_terms' AS table_name, (SELECT count(*) FROM top_terms) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM top_terms)) AS distinct_rows,
       (SELECT count(*) FROM top_terms) - (SELECT count(*) FROM (SELECT DISTINCT * FROM top_terms)) AS duplicate_rows
UNION ALL
SELECT 'nicotine_survey' AS table_name, (SELECT count(*) FROM nicotine_survey) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM nicotine_survey)) AS distinct_rows,
       (SELECT count(*) FROM nicotine_survey) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nicotine_survey)) AS duplicate_rows
