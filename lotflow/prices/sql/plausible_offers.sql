-- The stored offers whose price and mileage are believable.
SELECT * FROM price_observations WHERE price BETWEEN 500 AND 500000 AND mileage BETWEEN 0 AND 500000
