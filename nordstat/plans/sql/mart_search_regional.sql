-- Regional search interest labelled by exact keyword.
SELECT country_code,
       CASE country_code WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway'
                         WHEN 'DK' THEN 'Denmark' WHEN 'FI' THEN 'Finland' END AS country_name,
       region, keyword,
       CASE keyword WHEN 'snus' THEN 'Snus' WHEN 'nuuska' THEN 'Snus'
                    WHEN 'nikotinpåsar' THEN 'Nicotine Pouches' WHEN 'nikotinposer' THEN 'Nicotine Pouches'
                    WHEN 'nikotiinipussit' THEN 'Nicotine Pouches' WHEN 'ZYN' THEN 'Nicotine Pouches'
       END AS product_category,
       CASE WHEN keyword = 'ZYN' THEN 'ZYN Brand' ELSE 'Category Search' END AS search_type,
       search_interest
FROM search_regional
WHERE search_interest > 0
