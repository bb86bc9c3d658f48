-- The documents of the catalogue after the reload, and whether each is new or has changed.
WITH auctions AS (
    SELECT is_new, auction_date, borough, location_order,
           list(COLUMNS(* EXCLUDE (is_new, auction_date, borough, location_order))
                ORDER BY lot_number NULLS LAST, vin, state NULLS FIRST, lienholder_name NULLS FIRST)
    FROM catalog_editions
    GROUP BY is_new, auction_date, borough, location_order
), published AS (
    SELECT is_new, auction_date, borough, location_order, len(vin) AS lots,
           to_json({
               'global': struct_pack(auction_date, borough, location_order),
               'records': struct_pack(
                   *COLUMNS(* EXCLUDE (is_new, auction_date, borough, location_order)))
           })::VARCHAR AS document
    FROM auctions
)
SELECT * EXCLUDE (is_new),
       document NOT IN (SELECT document FROM published WHERE NOT is_new) AS revised
FROM published
WHERE is_new
