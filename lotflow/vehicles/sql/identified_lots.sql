-- The staged lots whose VIN is valid.
SELECT * FROM named_lots WHERE vin IN (SELECT vin FROM validate_vins WHERE verdict = 'valid')
