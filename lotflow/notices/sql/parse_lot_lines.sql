-- One lot per line that holds a VIN.
WITH found AS (
    SELECT url, line_no,
           regexp_extract(line, '[0-9A-HJ-NPR-Z]{17}') AS vin,
           regexp_extract_all(line, '[\pL\pN_]+') AS words,
           string_split(line, vin)[2] AS tail
    FROM notice_lines
    WHERE regexp_matches(line, '[0-9A-HJ-NPR-Z]{17}')
)
SELECT url, line_no,
       [w FOR w IN words IF w SIMILAR TO '[0-9]{1,2}'][1]::INTEGER AS lot_number,
       [w FOR w IN words IF (w SIMILAR TO '[0-9]{4}') AND w >= '1960' AND w <= '2029'][1]::INTEGER
           AS model_year,
       NULL::VARCHAR AS make,
       [w FOR w IN words IF w SIMILAR TO '[0-9A-Za-z]{6,8}'][1] AS license_plate,
       [w FOR w IN words IF w SIMILAR TO '[A-Z]{2}'][1] AS state,
       vin,
       CASE WHEN regexp_matches(tail, '[\pL\pN_]')
            THEN regexp_replace(tail, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
       END AS lienholder_name
FROM found
