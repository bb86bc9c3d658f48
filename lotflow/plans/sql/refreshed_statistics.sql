-- The statistics of the latest page of each due key, if that page shows a price.
SELECT * EXCLUDE (fetched_at), TIMESTAMP '2025-06-16 08:00:00' AS last_updated
FROM page_statistics
    SEMI JOIN latest_pages USING (scrape_id)
    SEMI JOIN stale_price_keys USING (make, model, year)
