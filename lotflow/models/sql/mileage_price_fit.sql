-- Each key's least-squares line of price on mileage.
SELECT make, model, year, count(*) AS offers, regr_intercept(price, mileage) AS intercept,
       regr_slope(price, mileage) AS price_per_mile
FROM plausible_offers
GROUP BY make, model, year
HAVING count(*) >= 5 AND count(DISTINCT mileage) >= 2
