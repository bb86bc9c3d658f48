-- Printed years and makes that contradict the decoded VIN.
SELECT url, vin, 'model_year' AS field, s.model_year::VARCHAR AS notice_value,
       d.model_year AS decoded_value
FROM staging s JOIN decoded d USING (vin)
WHERE d.model_year <> 'Not Applicable' AND s.model_year::VARCHAR <> d.model_year
UNION
SELECT url, vin, 'make', s.make, d.make
FROM staging s JOIN decoded d USING (vin)
WHERE d.make <> 'Not Applicable' AND NOT starts_with(upper(d.make), upper(s.make))
