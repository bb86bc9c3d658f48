-- The appearances of vehicles that came to auction on several dates.
SELECT vin, auction_date,
       (row_number() OVER by_date)::INTEGER AS appearance_no,
       (count(*) OVER (PARTITION BY vin))::INTEGER AS appearances,
       notices,
       lag(auction_date) OVER by_date AS previous_date,
       (auction_date - previous_date)::INTEGER AS gap_days
FROM (SELECT vin, auction_date, count(DISTINCT url) AS notices FROM identified_lots GROUP BY ALL)
WINDOW by_date AS (PARTITION BY vin ORDER BY auction_date)
QUALIFY appearances >= 2
