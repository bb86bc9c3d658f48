-- The median ratio of market price to new price, per make and age in 2025.
SELECT make, 2025 - year::INTEGER AS age, count(*) AS vehicles,
       median(median_price / base_price::DOUBLE) AS median_retention
FROM (SELECT DISTINCT vin, make, model, model_year AS year, base_price FROM decoded)
    JOIN price_aggregates USING (make, model, year)
WHERE (year SIMILAR TO '[0-9]{4}') AND (base_price SIMILAR TO '[0-9]{1,12}(\.[0-9]+)?')
  AND try_cast(base_price AS DOUBLE) > 0
GROUP BY ALL
