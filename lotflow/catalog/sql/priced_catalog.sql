-- The distinct lots from 2025-06-16 on with their stored prices.
SELECT DISTINCT auction_date, borough, location_order, lot_number, s.vin, k.make, k.model, k.year,
       min_price, median_price, max_price, median_mileage,
       CASE WHEN k.vin IS NULL THEN 'undecoded'
            WHEN a.make IS NULL THEN 'unpriced'
            WHEN last_updated >= TIMESTAMP '2024-12-16' THEN 'fresh'
            ELSE 'stale'
       END AS price_status
FROM staging s
    LEFT JOIN vehicle_keys k ON k.vin = s.vin
    LEFT JOIN price_aggregates a ON a.make = k.make AND a.model = k.model AND a.year = k.year
WHERE auction_date >= DATE '2025-06-16'
