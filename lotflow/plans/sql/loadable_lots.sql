-- The lots that an attempt at each downloaded notice would stage.
SELECT lot_number, model_year, make, license_plate, state, vin, lienholder_name,
       auction_date, borough, location_order, url
FROM select_table_or_fallback JOIN attempt_outcomes USING (url) JOIN notice_url_metadata USING (url)
WHERE status = 'loaded_url' AND url NOT IN (SELECT url FROM staging)
