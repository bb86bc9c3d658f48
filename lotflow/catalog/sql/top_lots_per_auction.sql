-- The five dearest vehicles of each upcoming auction.
SELECT auction_date, borough, location_order,
       (row_number() OVER (PARTITION BY auction_date, borough, location_order
                           ORDER BY median_price DESC, vin))::INTEGER AS place,
       vin, min(lot_number) AS lot_number, make, model, year, median_price
FROM priced_catalog
WHERE median_price IS NOT NULL
GROUP BY auction_date, borough, location_order, vin, make, model, year, median_price
QUALIFY place <= 5
