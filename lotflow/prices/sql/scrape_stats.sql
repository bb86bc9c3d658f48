-- The statistics of each past search.
SELECT scrape_id, make, model, year, fetched_at, count(price) AS prices, count(mileage) AS mileages,
       max(price) AS max_price, min(price) AS min_price, median(price) AS median_price,
       max(mileage) AS max_mileage, min(mileage) AS min_mileage, median(mileage) AS median_mileage
FROM (SELECT *, if(field = 'price', number, NULL) AS price,
             if(field = 'mileage', number, NULL) AS mileage
      FROM scraped_numbers)
GROUP BY ALL
