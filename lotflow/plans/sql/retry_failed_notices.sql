-- A further attempt at each notice that has never loaded.
SELECT url, earlier_attempts, coalesce(status, 'ConnectionError') AS status,
       (SELECT count(*) FROM loadable_lots l WHERE l.url = failed.url) AS lots_added
FROM (SELECT url, count(*) AS earlier_attempts FROM ledger GROUP BY url) failed
    LEFT JOIN attempt_outcomes USING (url)
WHERE url NOT IN (SELECT url FROM ledger WHERE status = 'loaded_url')
