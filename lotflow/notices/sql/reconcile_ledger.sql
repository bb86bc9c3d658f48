-- The ledger's claims about each URL beside its staged lots.
WITH counted AS (
    SELECT url,
           (SELECT count(*) FROM ledger l WHERE l.url = u.url) AS attempts,
           (SELECT count(*) FROM ledger l WHERE l.url = u.url AND status = 'loaded_url') AS loads,
           (SELECT count(*) FROM staging s WHERE s.url = u.url) AS lots,
           (SELECT status FROM ledger l WHERE l.url = u.url
            ORDER BY process_time DESC, status DESC LIMIT 1) AS last_status
    FROM (SELECT url FROM ledger UNION SELECT url FROM staging) u
)
SELECT *,
       CASE WHEN attempts = 0 THEN 'unrecorded'
            WHEN loads = 0 AND lots > 0 THEN 'failed_with_lots'
            WHEN loads = 0 THEN 'failed'
            WHEN lots = 0 THEN 'loaded_without_lots'
            WHEN loads > 1 THEN 'loaded_twice'
            ELSE 'ok'
       END AS finding
FROM counted
