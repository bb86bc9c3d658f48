-- Staged VINs without a decoded row.
SELECT vin FROM staging EXCEPT SELECT vin FROM decoded
