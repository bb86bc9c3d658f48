-- How each column of the decoded table is filled once every new variable has one.
WITH cells AS (
    SELECT variable, false AS is_new, vin, value
    FROM attribute_variables LEFT JOIN (
        SELECT *
        FROM (SELECT * FROM decoded UNION ALL SELECT * FROM decode_vehicles)
            UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (vin))))
    ) USING (attribute)
    UNION ALL
    SELECT variable, true, vin, NULL FROM detect_schema_drift CROSS JOIN decoded
    UNION ALL
    SELECT variable, true, vin, coalesce(value, 'Not Applicable')
    FROM (SELECT variable, vin FROM detect_schema_drift CROSS JOIN undecoded_vins)
        LEFT JOIN decoder_answers USING (vin, variable)
)
SELECT variable, is_new, count(vin) - count(value) AS null_rows,
       count(*) FILTER (value = 'Not Applicable') AS sentinel_rows,
       count(nullif(value, 'Not Applicable')) AS value_rows,
       count(DISTINCT nullif(value, 'Not Applicable')) AS distinct_values
FROM cells
GROUP BY variable, is_new
