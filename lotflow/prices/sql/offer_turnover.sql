-- The offers of each search compared with those of its key's previous search.
WITH searches AS (
    SELECT scrape_id, make, model, year, fetched_at, list(DISTINCT [mileage, price]) AS offers,
           list(DISTINCT [mileage, lowest]) AS lows
    FROM (SELECT *, min(price) OVER (PARTITION BY scrape_id, make, model, year, fetched_at, mileage)
                        AS lowest
          FROM pair_price_mileage)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(scrape_id) OVER in_time AS previous_scrape_id,
           lag(offers) OVER in_time AS old_offers, lag(lows) OVER in_time AS old_lows
    FROM searches
    WINDOW in_time AS (PARTITION BY make, model, year ORDER BY fetched_at, scrape_id)
)
SELECT scrape_id, make, model, year, fetched_at, previous_scrape_id,
       len(list_intersect(offers, old_offers)) AS kept,
       len(offers) - kept AS added, len(old_offers) - kept AS gone,
       len([low FOR low IN lows
            IF list_bool_or([was[1] = low[1] AND was[2] > low[2] FOR was IN old_lows])]) AS reduced
FROM steps
WHERE previous_scrape_id IS NOT NULL
