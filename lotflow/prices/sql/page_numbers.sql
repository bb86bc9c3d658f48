-- The price and the mileage at each position of the saved result pages.
WITH stripped AS (
    SELECT *, replace(trim(text, if(field = 'price', '$', ' mi.')), ',', '') AS digits,
           if(digits SIMILAR TO '[0-9]{1,18}', digits, NULL)::BIGINT AS number
    FROM extract_listing_fields
)
SELECT scrape_id, make, model, year, fetched_at, pos,
       max(number) FILTER (field = 'price') AS price,
       max(number) FILTER (field = 'mileage') AS mileage
FROM stripped
GROUP BY ALL
