-- The price key of each decoded VIN.
SELECT DISTINCT vin, make, model, model_year AS year FROM decoded
