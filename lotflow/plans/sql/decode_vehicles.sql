-- One wide row for each undecoded VIN.
SELECT *
FROM (SELECT vins.vin, attribute, coalesce(value, 'Not Applicable') AS value
      FROM undecoded_vins vins
          CROSS JOIN attribute_variables names
          LEFT JOIN decoder_answers a ON a.vin = vins.vin AND a.variable = names.variable)
    PIVOT (first(value) FOR attribute IN (
        'model_year', 'make', 'model', 'trim_level', 'series', 'body_class', 'drive_type',
        'cylinders', 'displacement', 'fuel_type', 'engine_configuration', 'base_price',
        'transmission'))
