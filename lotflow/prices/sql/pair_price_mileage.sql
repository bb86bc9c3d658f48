-- The price and mileage at the same position of a past search.
SELECT scrape_id, make, model, year, fetched_at, pos, p.number AS price, m.number AS mileage
FROM scraped_numbers p JOIN scraped_numbers m USING (scrape_id, make, model, year, fetched_at, pos)
WHERE p.field = 'price' AND m.field = 'mileage' AND p.number IS NOT NULL AND m.number IS NOT NULL
