-- The stream ends up publishing what the batch job publishes.
SELECT * EXCLUDE (position) FROM export_catalog
