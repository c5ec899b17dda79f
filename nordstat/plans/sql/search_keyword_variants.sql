-- Keywords that fold (lower case, trimmed) to a known keyword without matching it exactly.
WITH k AS (
    SELECT * FROM (VALUES ('snus'), ('nuuska'), ('nikotinpåsar'), ('nikotinposer'),
                          ('nikotiinipussit'), ('ZYN')) AS t(known)
)
SELECT s.country_code, s.keyword, k.known AS matches_keyword, count(*) AS rows,
       count(s.search_interest) AS rows_with_interest
FROM search_weekly s JOIN k ON lower(trim(s.keyword)) = lower(k.known)
WHERE s.keyword NOT IN (SELECT known FROM k)
GROUP BY 1, 2, 3
