-- Per key, the newest of its stored row and its priced pages; the stored row wins a tie.
SELECT * EXCLUDE (scrape_id)
FROM (SELECT NULL::BIGINT AS scrape_id, * FROM price_aggregates
      UNION ALL
      SELECT * FROM page_statistics)
QUALIFY row_number() OVER (PARTITION BY make, model, year
                           ORDER BY last_updated DESC NULLS LAST, scrape_id DESC NULLS FIRST) = 1
