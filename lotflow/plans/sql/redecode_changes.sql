-- Stored attribute values on which the decoder now disagrees.
WITH stored AS (
    SELECT vin, attribute, nullif(value, 'Not Applicable') AS old_value
    FROM (SELECT DISTINCT * FROM decoded SEMI JOIN vin_attributes USING (vin))
        UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (vin))))
)
SELECT vin, attribute, old_value, nullif(value, 'Not Applicable') AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change
FROM stored
    JOIN attribute_variables USING (attribute)
    LEFT JOIN decoder_answers USING (vin, variable)
WHERE old_value IS DISTINCT FROM (new_value)
