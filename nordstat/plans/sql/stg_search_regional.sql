-- Regional search interest with positive interest.
SELECT country_code, region, keyword, search_interest, ingested_at
FROM search_regional
WHERE search_interest > 0
