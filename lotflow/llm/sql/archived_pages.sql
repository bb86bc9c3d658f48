WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                               ('0b' || substr(digest_bits, first, 5))::INTEGER + 1, 1)
                        FOR first IN range(1, 160, 5)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
