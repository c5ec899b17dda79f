-- Yearly search interest per product beside the survey share of daily users.
WITH s AS (
    SELECT country_code, CAST(year(CAST(date AS DATE)) AS BIGINT) AS year,
           CASE WHEN keyword IN ('snus', 'nuuska') THEN 'snus'
                WHEN keyword IN ('nikotinpåsar', 'nikotinposer', 'nikotiinipussit', 'ZYN') THEN 'nicotine_pouch'
           END AS product,
           search_interest
    FROM search_weekly WHERE search_interest IS NOT NULL
), sa AS (
    SELECT country_code, year, product, avg(search_interest) AS avg_search_interest
    FROM s WHERE product IS NOT NULL GROUP BY 1, 2, 3
), p AS (
    SELECT country_code, year, product, avg(pct_users) AS avg_pct_users
    FROM nicotine_survey
    WHERE NOT (coalesce(source = 'SSB', false) AND coalesce(year < 2014, false))
    GROUP BY 1, 2, 3
)
SELECT sa.country_code, sa.year, sa.product, sa.avg_search_interest, p.avg_pct_users
FROM sa JOIN p ON p.country_code = sa.country_code AND p.year = sa.year AND p.product = sa.product
