-- The answers for undecoded VINs that no column takes.
SELECT *
FROM decoder_answers SEMI JOIN undecoded_vins USING (vin)
WHERE variable <> 'vin' AND variable NOT IN (SELECT variable FROM attribute_variables)
