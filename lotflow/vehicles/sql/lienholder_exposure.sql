-- Each lienholder's vehicles and their market value on 2025-06-16.
SELECT lienholder, count(*) AS vehicles,
       count(*) FILTER (last_auction >= DATE '2025-06-16') AS upcoming_vehicles,
       count(median_price) AS priced_vehicles, sum(median_price) AS market_value
FROM (SELECT lienholder, vin, max(auction_date) AS last_auction FROM named_lots GROUP BY ALL)
    LEFT JOIN vehicle_keys USING (vin)
    LEFT JOIN price_aggregates USING (make, model, year)
WHERE lienholder IS NOT NULL
GROUP BY lienholder
