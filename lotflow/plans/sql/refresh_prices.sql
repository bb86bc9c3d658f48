-- The stored statistics after the refresh of 2025-06-16.
SELECT * FROM price_aggregates ANTI JOIN refreshed_statistics USING (make, model, year)
UNION ALL
SELECT * EXCLUDE (scrape_id) FROM refreshed_statistics
