WITH RECURSIVE word_lists AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle_sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[first:first + 4], ' ')
                                  FOR first IN range(1, greatest(len(words) - 3, 2))
                                  IF len(words) > 0]) AS shingles
    FROM word_lists
), incidence AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets
), linked_pairs AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM incidence a JOIN incidence b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM shingle_sets
    UNION
    SELECT r.doc_id, l.partner FROM reachable r JOIN linked_pairs l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM linked_pairs l WHERE l.doc_id = s.doc_id) AS n_links
FROM shingle_sets s
