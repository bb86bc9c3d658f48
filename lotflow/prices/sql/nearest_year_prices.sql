-- For each unpriced key, the price of its model's nearest year.
SELECT k.*, donor.year AS donor_year,
       try_cast(donor.year AS INTEGER) - k.year::INTEGER AS year_gap, donor.median_price
FROM unpriced_keys k LEFT JOIN price_aggregates donor
    ON donor.make = k.make AND donor.model = k.model AND donor.year SIMILAR TO '[0-9]{4}'
QUALIFY row_number() OVER (PARTITION BY k.make, k.model, k.year
                           ORDER BY abs(year_gap), year_gap) = 1
