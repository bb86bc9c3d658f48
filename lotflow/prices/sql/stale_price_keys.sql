-- The keys that are due for a search on 2025-06-16.
SELECT DISTINCT make, model, year, search_url
FROM searched_keys LEFT JOIN price_aggregates USING (make, model, year)
WHERE vin IN (SELECT vin FROM staging WHERE auction_date >= DATE '2025-06-16')
  AND (last_updated IS NULL OR last_updated < TIMESTAMP '2024-12-16')
