-- Keys that share their search address with another key.
SELECT *, count(*) OVER (PARTITION BY search_url) AS spellings,
       row_number() OVER (PARTITION BY search_url ORDER BY vehicles DESC, make, model) = 1
           AS is_main
FROM (SELECT make, model, year, search_url, count(*) AS vehicles FROM searched_keys GROUP BY ALL)
WHERE search_url IS NOT NULL
QUALIFY spellings > 1
