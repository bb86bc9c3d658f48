-- One JSON document per fifty lots of each upcoming auction.
WITH paged AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY auction_date, borough, location_order
                                      ORDER BY position) / 50)::INTEGER AS page
    FROM upcoming_catalog
), gathered AS (
    SELECT auction_date, borough, location_order, page,
           list(COLUMNS(* EXCLUDE (auction_date, borough, location_order, page)) ORDER BY position)
    FROM paged
    GROUP BY auction_date, borough, location_order, page
)
SELECT auction_date, borough, location_order, page, len(vin) AS lots,
       to_json({
           'global': struct_pack(auction_date, borough, location_order, page),
           'records': struct_pack(
               *COLUMNS(* EXCLUDE (position, auction_date, borough, location_order, page)))
       })::VARCHAR AS document
FROM gathered
