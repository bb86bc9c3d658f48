-- Each key's median price per month, beside that of the month before.
WITH months AS (
    SELECT make, model, year, month, count(*) AS prices, median(price) AS median_price
    FROM asking_prices
    GROUP BY ALL
)
SELECT later.*, earlier.median_price AS previous_median,
       later.median_price / nullif(earlier.median_price, 0) AS price_ratio
FROM months later LEFT JOIN months earlier
    ON (earlier.make, earlier.model, earlier.year) = (later.make, later.model, later.year)
   AND earlier.month + INTERVAL 1 MONTH = later.month
