-- The staged lots after the amended notices that still load have been loaded again.
WITH reloadable AS (
    SELECT url FROM attempt_outcomes SEMI JOIN amended_notice_changes USING (url)
    WHERE status = 'loaded_url'
)
SELECT *, false AS reloaded FROM staging ANTI JOIN reloadable USING (url)
UNION ALL
SELECT lot_number, model_year, make, license_plate, state, vin, lienholder_name,
       auction_date, borough, location_order, url, true
FROM select_table_or_fallback JOIN reloadable USING (url) JOIN notice_url_metadata USING (url)
