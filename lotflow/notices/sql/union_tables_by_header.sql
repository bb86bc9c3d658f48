-- The lots of every table with a VIN column, each cell found by its heading.
WITH named AS (
    SELECT DISTINCT body.url, body.row_no,
           [body.cells[list_position(head.cells, heading)]
            FOR heading IN ['#', 'YEAR', 'MAKE', 'PLATE#', 'ST', 'VEHICLE ID', 'LIENHOLDER']] AS lot
    FROM doc_rows body JOIN doc_rows head ON head.url = body.url
    WHERE head.row_no = 0 AND body.row_no <> 0
)
SELECT url, row_no,
       if(lot[1] SIMILAR TO '[0-9]{1,9}', lot[1], NULL)::INTEGER AS lot_number,
       if(lot[2] SIMILAR TO '[0-9]{1,9}', lot[2], NULL)::INTEGER AS model_year,
       lot[3] AS make, lot[4] AS license_plate, lot[5] AS state, lot[6] AS vin,
       lot[7] AS lienholder_name
FROM named
WHERE lot[6] <> 'VEHICLE ID'
