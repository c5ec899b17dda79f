-- Survey rows of both countries; only the Norwegian survey is cut before 2014.
SELECT country_code, year, age_group, gender, product, pct_users
FROM nicotine_survey
WHERE NOT (coalesce(source = 'SSB', false) AND coalesce(year < 2014, false))
