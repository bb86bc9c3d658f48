-- The last priced search before each auction day of each decoded vehicle.
SELECT vin, auction_date, scrape_id, fetched_at, median_price
FROM (SELECT DISTINCT vin, auction_date FROM staging)
    JOIN vehicle_keys k USING (vin)
    LEFT JOIN scrape_stats s
        ON s.make = k.make AND s.model = k.model AND s.year = k.year
       AND s.prices > 0 AND s.fetched_at < auction_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY vin, auction_date
                           ORDER BY fetched_at DESC, scrape_id DESC) = 1
