-- The first value of each VIN and variable, with the marker for null.
SELECT vin, variable, coalesce(value, 'Not Applicable') AS value
FROM vin_attributes
QUALIFY row_number() OVER (PARTITION BY vin, variable ORDER BY ord) = 1
