-- Per field, how the first text line of each table lot compares with the table.
WITH guesses AS (
    SELECT * FROM parse_lot_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY url, vin)
), fields AS (
    SELECT unnest(['lot_number', 'model_year', 'license_plate', 'state', 'lienholder_name'])
               AS field
), compared AS (
    SELECT g.url IS NOT NULL AS found,
           unnest(['lot_number', 'model_year', 'license_plate', 'state', 'lienholder_name'])
               AS field,
           unnest([t.lot_number::VARCHAR, t.model_year::VARCHAR, t.license_plate, t.state,
                   t.lienholder_name]) AS truth,
           unnest([g.lot_number::VARCHAR, g.model_year::VARCHAR, g.license_plate, g.state,
                   g.lienholder_name]) AS guess
    FROM select_table_or_fallback t LEFT JOIN guesses g ON g.url = t.url AND g.vin = t.vin
    WHERE t.source = 'table'
)
SELECT field, count(found) AS table_lots, count(*) FILTER (found) AS matched,
       count(*) FILTER (found AND truth IS NOT DISTINCT FROM (guess)) AS agreeing,
       count(*) FILTER (found AND truth IS NOT NULL AND guess IS NULL) AS missed,
       matched - agreeing - missed AS wrong
FROM fields LEFT JOIN compared USING (field)
GROUP BY field
