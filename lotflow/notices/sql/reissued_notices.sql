-- Pairs of notices that share at least three valid VINs and four fifths of their union.
WITH listed AS (
    SELECT url, vin, count(*) OVER (PARTITION BY url) AS size
    FROM (SELECT DISTINCT url, vin FROM identified_lots)
)
SELECT a.url AS url_a, b.url AS url_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM listed a JOIN listed b ON a.vin = b.vin AND a.url < b.url
GROUP BY a.url, b.url, a.size, b.size
HAVING shared >= 3 AND 5 * shared >= 4 * (a.size + b.size - shared)
