-- The stream ends up with the offers that a backfill gives.
SELECT * EXCLUDE (action) FROM backfill_price_observations
