-- One JSON document per upcoming auction.
WITH auctions AS (
    SELECT auction_date, borough, location_order,
           list(COLUMNS(* EXCLUDE (auction_date, borough, location_order)) ORDER BY position)
    FROM upcoming_catalog
    GROUP BY auction_date, borough, location_order
)
SELECT row_number() OVER (ORDER BY auctions.position[1]) AS position,
       auction_date, borough, location_order, len(vin) AS lots,
       to_json({
           'global': struct_pack(auction_date, borough, location_order),
           'records': struct_pack(
               *COLUMNS(* EXCLUDE (position, auction_date, borough, location_order)))
       })::VARCHAR AS document
FROM auctions
