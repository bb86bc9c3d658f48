-- The most recent saved page of each key.
SELECT make, model, year, scrape_id
FROM listing_pages
QUALIFY row_number() OVER (PARTITION BY make, model, year
                           ORDER BY fetched_at DESC, scrape_id DESC) = 1
