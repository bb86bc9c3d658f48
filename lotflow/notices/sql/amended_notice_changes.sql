-- Vehicles whose versions in a notice differ between staging and the latest reading.
WITH staged AS (
    SELECT url, vin,
           list_sort(list(DISTINCT
               (lot_number, model_year, make, license_plate, state, lienholder_name))) AS versions
    FROM staging SEMI JOIN select_table_or_fallback USING (url)
    GROUP BY url, vin
), reread AS (
    SELECT url, vin,
           list_sort(list(DISTINCT
               (lot_number, model_year, make, license_plate, state, lienholder_name))) AS versions
    FROM select_table_or_fallback SEMI JOIN staging USING (url)
    GROUP BY url, vin
)
SELECT url, vin,
       CASE WHEN s.versions IS NULL THEN 'added' WHEN r.versions IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(len(s.versions), 0) AS staged_versions,
       coalesce(len(r.versions), 0) AS current_versions
FROM staged s FULL JOIN reread r USING (url, vin)
WHERE s.versions IS DISTINCT FROM r.versions
