-- The upcoming lots, with all new VINs decoded, before and after the amended notices are reloaded.
WITH lots AS (
    SELECT false AS is_new, * FROM staging
    UNION ALL
    SELECT true, * EXCLUDE (reloaded) FROM reload_amended_notices
), answers AS (
    SELECT vins.vin, attribute, coalesce(value, 'Not Applicable') AS value
    FROM (SELECT vin FROM lots EXCEPT SELECT vin FROM decoded) vins
        CROSS JOIN attribute_variables names
        LEFT JOIN decoder_answers a ON a.vin = vins.vin AND a.variable = names.variable
), vehicles AS (
    SELECT * FROM decoded
    UNION ALL
    SELECT * FROM answers PIVOT (first(value) FOR attribute IN (
        'model_year', 'make', 'model', 'trim_level', 'series', 'body_class', 'drive_type',
        'cylinders', 'displacement', 'fuel_type', 'engine_configuration', 'base_price',
        'transmission'))
)
SELECT *
FROM (SELECT is_new, auction_date, borough, location_order, lot_number, state, lienholder_name, vin
      FROM lots
      WHERE auction_date >= DATE '2025-06-16')
    JOIN (SELECT vin, nullif(COLUMNS(* EXCLUDE (vin)), 'Not Applicable') FROM vehicles) USING (vin)
