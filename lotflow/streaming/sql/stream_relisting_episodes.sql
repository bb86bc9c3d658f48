-- Each vehicle's auction dates, grouped where they lie at most 60 days apart.
WITH days AS (
    SELECT DISTINCT vin, auction_date FROM identified_lots
), openings AS (
    SELECT vin, auction_date AS first_date
    FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM days e
        WHERE e.vin = d.vin AND d.auction_date - e.auction_date BETWEEN 1 AND 60)
)
SELECT d.vin, first_date, max(auction_date) AS last_date, count(*) AS appearances
FROM days d ASOF JOIN openings o ON o.vin = d.vin AND auction_date >= first_date
GROUP BY d.vin, first_date
