-- When, and in how many spells, each link was on its index page.
WITH snapshots AS (
    SELECT page_id, url AS page_url, fetched_at,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS turn,
           count(*) OVER (PARTITION BY url) AS turns
    FROM index_pages
    WHERE page_id IN (SELECT page_id FROM extract_document_links)
), sightings AS (
    SELECT *, lag(turn) OVER (PARTITION BY page_url, href ORDER BY turn) AS turn_before
    FROM snapshots JOIN (SELECT DISTINCT page_id, href FROM extract_document_links) USING (page_id)
)
SELECT page_url, href, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS snapshots,
       count(*) FILTER (turn_before IS DISTINCT FROM (turn - 1)) AS spells,
       bool_or(turn = turns) AS still_listed
FROM sightings
GROUP BY page_url, href
