-- Upcoming lots per borough and value of each facet.
SELECT borough, facet, value, count(*) AS lots, count(DISTINCT vin) AS vehicles,
       lots / any_value(in_borough) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY borough) AS in_borough FROM upcoming_catalog)
    UNPIVOT INCLUDE NULLS (
        value FOR facet IN (make, model_year, body_class, drive_type, fuel_type, transmission))
GROUP BY borough, facet, value
