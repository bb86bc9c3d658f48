-- The distinct scraped texts, each with its number if it is one.
SELECT DISTINCT *,
       replace(CASE field WHEN 'price' THEN trim(text, '$') WHEN 'mileage' THEN trim(text, ' mi.')
               END, ',', '') AS digits,
       if(digits SIMILAR TO '[0-9]{1,18}', digits, NULL)::BIGINT AS number
FROM listing_fields
