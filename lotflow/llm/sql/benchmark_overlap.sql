WITH word_lists AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_runs AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS place
          FROM word_lists WHERE item_id IS NOT NULL AND len(words) > 0)
), document_runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[first:first + width - 1], ' ')
                   FOR first IN range(1, len(words) - width + 2)]) AS passage
    FROM word_lists, (SELECT DISTINCT width FROM item_runs)
    WHERE doc_id IS NOT NULL
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM document_runs JOIN item_runs USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM word_lists WHERE doc_id IS NOT NULL)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
