-- Each page's host and path, with the longest rule that fits them and its verdict.
WITH url_rules(ruled_host, ruled_path, verdict) AS (VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
), url_parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, ruled_host || ruled_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM url_parts LEFT JOIN url_rules
    ON ends_with('.' || host, '.' || ruled_host) AND starts_with(path, ruled_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
