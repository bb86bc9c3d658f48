-- The stream stages what the batch job stages.
SELECT * FROM ingest_notices
