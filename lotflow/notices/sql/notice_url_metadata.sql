-- The auction that each downloaded URL names.
WITH runs AS (
    SELECT DISTINCT url, regexp_extract(url, '[0-9]{6,8}') AS run FROM responses
), readings AS (
    SELECT url, run,
           CASE length(run)
               WHEN 6 THEN [run[:4] || if(run[5:] >= '69', '19', '20') || run[5:]]
               WHEN 7 THEN [run[:2] || '0' || run[3:], '0' || run]
               ELSE [run]
           END AS spellings,
           coalesce(try_strptime(spellings[1], '%m%d%Y'), try_strptime(spellings[2], '%m%d%Y'))
               AS parsed
    FROM runs
)
SELECT url,
       CASE WHEN year(parsed) BETWEEN 1678 AND 2261 THEN parsed::DATE END AS auction_date,
       [name FOR name IN ['bronx', 'brooklyn', 'statenisland', 'queens', 'manhattan']
             IF contains(url, name)][1] AS borough,
       coalesce(try_cast(regexp_extract(url, '[-_]([0-9])[-_]', 1) AS INTEGER), 1)
           AS location_order,
       CASE WHEN run = '' THEN 'IndexError' WHEN auction_date IS NULL THEN 'ValueError' END
           AS date_error
FROM readings
