-- Every numeric price of the past searches, with its month.
SELECT make, model, year, date_trunc('month', fetched_at)::DATE AS month, number AS price
FROM scraped_numbers
WHERE field = 'price' AND number IS NOT NULL
