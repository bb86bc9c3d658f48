-- The upcoming auctions after the run of 2025-06-16. Besides the final tables, this needs what the
-- run wrote, as the tables added_lots, added_vehicles and refreshed_keys.
SELECT auction_date, borough, location_order, count(*) AS lots,
       count(*) FILTER (url IN (SELECT url FROM added_lots)) AS new_lots,
       count(*) FILTER (vin IN (SELECT vin FROM added_vehicles)) AS newly_decoded_lots,
       count(median_price) AS priced_lots, count(refreshed) AS refreshed_lots,
       sum(median_price) AS market_value
FROM (SELECT * EXCLUDE (make) FROM staging WHERE auction_date >= DATE '2025-06-16')
    LEFT JOIN vehicle_keys USING (vin)
    LEFT JOIN price_aggregates USING (make, model, year)
    LEFT JOIN refreshed_keys USING (make, model, year)
GROUP BY ALL
