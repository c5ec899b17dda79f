-- Monthly mean search interest per country and exact keyword.
WITH s AS (
    SELECT country_code, keyword,
           CASE keyword WHEN 'snus' THEN 'Snus' WHEN 'nuuska' THEN 'Snus'
                        WHEN 'nikotinpåsar' THEN 'Nicotine Pouches' WHEN 'nikotinposer' THEN 'Nicotine Pouches'
                        WHEN 'nikotiinipussit' THEN 'Nicotine Pouches' WHEN 'ZYN' THEN 'Nicotine Pouches'
           END AS product_category,
           CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
           CAST(month(CAST(date AS DATE)) AS BIGINT) AS month,
           search_interest
    FROM search_weekly WHERE search_interest IS NOT NULL
)
SELECT country_code, keyword, product_category, year, month,
       avg(search_interest) AS avg_interest, count(*) AS rows
FROM s GROUP BY country_code, keyword, product_category, year, month
