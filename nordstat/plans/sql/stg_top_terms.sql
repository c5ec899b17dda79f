-- Top search terms: Nordic rows with a dated week, lower-cased terms.
SELECT CAST(week AS DATE) AS week, country_code, lower(term) AS term, rank, score,
       CAST(year(CAST(week AS DATE)) AS BIGINT) AS year,
       CAST(month(CAST(week AS DATE)) AS BIGINT) AS month,
       ingested_at
FROM top_terms
WHERE country_code IN ('SE', 'NO', 'DK', 'FI') AND week IS NOT NULL
