-- The due keys for which the refresh of 2025-06-16 finds no price.
SELECT make, model, year, search_url,
       CASE WHEN search_url IS NULL THEN 'incomplete_key' WHEN scrape_id IS NULL THEN 'no_page'
            ELSE 'no_price' END AS reason
FROM stale_price_keys
    ANTI JOIN refreshed_statistics USING (make, model, year)
    LEFT JOIN latest_pages USING (make, model, year)
