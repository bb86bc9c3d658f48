-- The log of the run of 2025-06-16. Besides the final tables, this needs what the run found and
-- wrote, as the tables attempted, added_lots, added_vehicles, due_keys and refreshed_keys.
SELECT TIMESTAMP '2025-06-16 08:00:00' AS run_time, *
FROM (VALUES
    ('ingest', 'notices', (SELECT count(*) FROM attempted)),
    ('ingest', 'failed', (SELECT count(*) FROM attempted WHERE status <> 'loaded_url')),
    ('ingest', 'lots', (SELECT count(*) FROM added_lots)),
    ('decode', 'vins', (SELECT count(*) FROM added_vehicles)),
    ('decode', 'unknown',
        (SELECT count(*) FROM added_vehicles ANTI JOIN vin_attributes USING (vin))),
    ('decode', 'dropped', (SELECT count(*) FROM dropped_attributes)),
    ('export', 'lots', (SELECT count(*) FROM upcoming_catalog)),
    ('export', 'documents', (SELECT count(*) FROM export_catalog)),
    ('prices', 'due', (SELECT count(*) FROM due_keys)),
    ('prices', 'unpriced',
        (SELECT count(*) FROM due_keys ANTI JOIN refreshed_keys USING (make, model, year))),
    ('prices', 'aggregates', (SELECT count(*) FROM refreshed_keys)),
    ('prices', 'observations',
        (SELECT count(*) FROM price_observations WHERE last_updated = '2025-06-16 08:00:00'))
) AS counts (stage, measure, row_count)
