-- The stored offers after the refresh of 2025-06-16.
WITH found AS (
    SELECT DISTINCT make, model, year, price, mileage
    FROM page_numbers SEMI JOIN refreshed_statistics USING (scrape_id)
    WHERE price IS NOT NULL AND mileage IS NOT NULL
)
SELECT * FROM price_observations ANTI JOIN found USING (make, model, year, price, mileage)
UNION ALL
SELECT *, TIMESTAMP '2025-06-16 08:00:00' FROM found
