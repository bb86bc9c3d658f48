-- Each vehicle's runs of auction dates with one lienholder.
WITH days AS (
    SELECT vin, auction_date, min(lienholder) AS lienholder FROM identified_lots GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY auction_date)
              - row_number() OVER (PARTITION BY vin, lienholder ORDER BY auction_date) AS run
    FROM days
)
SELECT vin, min(auction_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY vin ORDER BY valid_from) AS valid_to,
       lienholder, count(*) AS appearances
FROM runs
GROUP BY vin, lienholder, run
