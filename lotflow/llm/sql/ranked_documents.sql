-- The fifty documents with the highest BM25 score, in whole numbers, for each benchmark item.
WITH all_terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), term_counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM all_terms WHERE NOT is_item GROUP BY ALL
), term_totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM term_counts
), term_weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM term_counts, term_totals GROUP BY term, n_docs
), length_norms AS (
    SELECT doc_id, 50 + 50 * sum(tf)::BIGINT * n_docs // n_terms AS m
    FROM term_counts, term_totals GROUP BY doc_id, n_docs, n_terms
), item_scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM all_terms WHERE is_item)
        JOIN term_counts USING (term) JOIN term_weights USING (term)
        JOIN length_norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score
FROM item_scores
WHERE score > 0
QUALIFY rank <= 50
