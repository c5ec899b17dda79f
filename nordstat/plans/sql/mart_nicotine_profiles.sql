-- Survey shares with each country and product's latest year flagged.
WITH s AS (
    SELECT country_code, year, age_group, gender, product, pct_users
    FROM nicotine_survey
    WHERE NOT (coalesce(source = 'SSB', false) AND coalesce(year < 2014, false))
)
SELECT country_code,
       CASE country_code WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway' END AS country_name,
       year, age_group, gender, product, pct_users,
       year = max(year) OVER (PARTITION BY country_code, product) AS is_latest_year
FROM s
