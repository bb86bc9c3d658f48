-- The stream decodes what the batch job decodes.
SELECT * FROM decode_vehicles
