-- Offers more than five median absolute deviations away from their key's median.
WITH centred AS (
    SELECT make, model, year, price, mileage, median(price) OVER per_key AS median_price
    FROM price_observations
    WINDOW per_key AS (PARTITION BY make, model, year)
    QUALIFY count(*) OVER per_key >= 8
)
SELECT *,
       median(abs(price - median_price)) OVER (PARTITION BY make, model, year) AS median_deviation,
       if(price < median_price, 'low', 'high') AS side
FROM centred
QUALIFY median_deviation > 0 AND abs(price - median_price) > 5 * median_deviation
