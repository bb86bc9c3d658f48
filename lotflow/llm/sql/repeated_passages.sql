WITH word_lists AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), single_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM word_lists
), word_runs AS (
    SELECT *, CASE WHEN count(*) OVER run = 13 THEN string_agg(word, ' ') OVER run END AS passage
    FROM single_words
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged_runs AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM word_runs
), judged_words AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged_runs
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM word_lists LEFT JOIN judged_words USING (doc_id)
GROUP BY doc_id
