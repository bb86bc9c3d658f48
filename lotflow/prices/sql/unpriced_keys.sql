-- Fully decoded keys with a four-digit year that have no stored price.
SELECT make, model, year
FROM vehicle_keys
WHERE make <> 'Not Applicable' AND model <> 'Not Applicable' AND year SIMILAR TO '[0-9]{4}'
EXCEPT
SELECT make, model, year FROM price_aggregates
