-- Plausible offers below seven tenths of the mean of the others within 10,000 miles.
SELECT o.make, o.model, o.year, o.price, o.mileage, count(*) AS comparables,
       avg(c.price) AS mean_price
FROM plausible_offers o JOIN plausible_offers c
    ON c.make = o.make AND c.model = o.model AND c.year = o.year
WHERE abs(c.mileage - o.mileage) <= 10000 AND (c.price <> o.price OR c.mileage <> o.mileage)
GROUP BY o.make, o.model, o.year, o.price, o.mileage
HAVING count(*) >= 5 AND 10 * o.price * count(*) < 7 * sum(c.price)
