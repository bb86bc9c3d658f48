-- Per key, the newest of its stored row and its priced searches; the stored row wins a tie.
WITH candidates AS (
    SELECT *, true AS stored FROM price_aggregates
    UNION ALL BY NAME
    SELECT * EXCLUDE (fetched_at, prices, mileages), fetched_at AS last_updated, false AS stored
    FROM scrape_stats
    WHERE prices > 0
)
SELECT * EXCLUDE (stored, scrape_id),
       CASE WHEN stored THEN 'kept'
            WHEN bool_or(stored) OVER (PARTITION BY make, model, year) THEN 'updated'
            ELSE 'inserted'
       END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY make, model, year
                           ORDER BY last_updated DESC NULLS LAST, stored DESC, scrape_id DESC) = 1
