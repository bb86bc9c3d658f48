-- Every stored or scraped offer with the last time it was seen.
SELECT make, model, year, price, mileage, greatest(max(stored), max(fetched_at)) AS last_updated,
       CASE WHEN max(stored) IS NULL THEN 'inserted'
            WHEN max(fetched_at) > max(stored) THEN 'updated'
            ELSE 'kept'
       END AS action
FROM (SELECT * EXCLUDE (last_updated), last_updated AS stored FROM price_observations
      UNION ALL BY NAME
      SELECT * FROM pair_price_mileage)
GROUP BY make, model, year, price, mileage
