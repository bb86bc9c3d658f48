-- Price quartiles per key and 25,000 miles.
SELECT make, model, year, mileage - (mileage % 25000 + 25000) % 25000 AS band_start,
       count(*) AS offers, quantile_cont(price, 0.25) AS low_price,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS high_price
FROM price_observations
GROUP BY ALL
