-- The statistics of the saved result pages that show a price.
SELECT scrape_id, make, model, year,
       max(price) AS max_price, min(price) AS min_price, median(price) AS median_price,
       max(mileage) AS max_mileage, min(mileage) AS min_mileage, median(mileage) AS median_mileage,
       fetched_at
FROM page_numbers
GROUP BY scrape_id, make, model, year, fetched_at
HAVING count(price) > 0
