-- Attempts and failures in every seven-day window that starts at a midnight.
SELECT process_time::DATE - days_back::INTEGER AS window_start, count(*) AS attempts,
       count(*) FILTER (status <> 'loaded_url') AS failures, failures / attempts AS failure_rate
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_back FROM ledger)
GROUP BY window_start
