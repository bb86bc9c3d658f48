-- Signs of trouble in each day's searches.
WITH searches AS (
    SELECT scrape_id, make, model, year, fetched_at,
           count(*) FILTER (field = 'price') AS price_rows,
           count(number) FILTER (field = 'price') AS prices,
           count(*) FILTER (field = 'mileage') AS mileage_rows,
           count(number) FILTER (field = 'mileage') AS mileages
    FROM scraped_numbers
    GROUP BY ALL
), days AS (
    SELECT fetched_at::DATE AS fetch_date, count(*) AS scrapes,
           count(*) FILTER (prices = 0) AS unpriced_scrapes,
           count(*) FILTER (price_rows <> mileage_rows) AS uneven_scrapes,
           sum(price_rows)::BIGINT AS price_texts, sum(price_rows - prices)::BIGINT AS bad_prices,
           sum(mileage_rows)::BIGINT AS mileage_texts,
           sum(mileage_rows - mileages)::BIGINT AS bad_mileages
    FROM searches
    GROUP BY fetch_date
)
SELECT *, (SELECT count(*) FROM pair_price_mileage WHERE fetched_at::DATE = fetch_date) AS pairs
FROM days
