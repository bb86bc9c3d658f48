-- The outcome of every new notice in the run of 2025-06-16.
SELECT url, coalesce(status, 'ConnectionError') AS status,
       TIMESTAMP '2025-06-16 08:00:00' AS process_time
FROM new_urls LEFT JOIN attempt_outcomes USING (url)
