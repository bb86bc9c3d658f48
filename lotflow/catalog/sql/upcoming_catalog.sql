-- The decoded lots from 2025-06-16 on, numbered in catalogue order.
SELECT row_number() OVER (
           ORDER BY auction_date, borough NULLS LAST, location_order, lot_number NULLS LAST,
                    vin, state NULLS FIRST, lienholder_name NULLS FIRST) AS position,
       *
FROM (SELECT lot_number, auction_date, state, lienholder_name, borough, location_order, vin
      FROM staging
      WHERE auction_date >= DATE '2025-06-16')
    JOIN (SELECT vin, nullif(COLUMNS(* EXCLUDE (vin)), 'Not Applicable') FROM decoded) USING (vin)
