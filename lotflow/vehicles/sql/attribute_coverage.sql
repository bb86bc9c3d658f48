-- Per make and attribute, how many vehicles have a value, and the commonest value.
WITH cells AS (
    SELECT nullif(make, 'Not Applicable') AS make, attribute,
           if(value IN ('', 'Not Applicable'), NULL, value) AS value
    FROM (SELECT DISTINCT * FROM decoded)
        UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (vin, make))))
)
SELECT make, attribute, count(*) AS vehicles, count(value) AS filled,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY uses DESC, value) AS top_value
FROM (SELECT *, count(value) OVER (PARTITION BY make, attribute, value) AS uses FROM cells)
GROUP BY make, attribute
