-- The variables of undecoded VINs that have no column.
SELECT variable, count(*) AS vins, count(*) FILTER (value <> 'Not Applicable') AS vins_with_value
FROM audit_dropped_attributes
GROUP BY variable
