-- The notices whose table has exactly the expected header.
SELECT DISTINCT url
FROM doc_rows
WHERE row_no = 0 AND cells = ['#', 'YEAR', 'MAKE', 'PLATE#', 'ST', 'VEHICLE ID', 'LIENHOLDER']
