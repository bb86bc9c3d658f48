-- Auctions, notices, distinct lots and vehicles by month and borough, with totals.
SELECT ['month_borough', 'month', 'borough', 'total'][grouping(month, borough) + 1] AS level,
       month, borough, count(DISTINCT (auction_date, borough, location_order)) AS auctions,
       count(DISTINCT url) AS notices, count(*) AS lots, count(DISTINCT vin) AS vehicles
FROM (SELECT DISTINCT *, date_trunc('month', auction_date)::DATE AS month FROM staging)
GROUP BY CUBE (month, borough)
HAVING count(*) > 0
